"""Document log-likelihood under a gated recurrent language model.

The output softmax is factored: from everything before it, the network predicts
the next token's group of classes and then its class in the group; within a class
words follow their counts over all training texts.  The commonest words have a class of their own, other
words share one with words of the same ending.  The end of a text is a token.

* Word counts are exact and gathered from every training text.  Counts of the
  commonest words are broadcast (at most ``HEAD_WORDS``); the rest are joined.
* The network (NumPy, truncated backpropagation) starts from a fit on a
  hash-chosen sample of about ``sample_texts`` whole texts.  Every task then
  carries it on over all of its training texts, and the weights that the tasks
  arrive at are averaged by their numbers of tokens.
* Texts are scored whole, many side by side, in windows of ``WINDOW`` tokens
  that hand their state on.
"""

from __future__ import annotations

import copy
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.language import fold
from tessera.llm.spans import blocks, byte_class, runs, slices, span_hashes, utf8
from tessera.plans.common import output_dir, write_parquet
from tessera.tables import read_table

HEAD_WORDS = 1 << 18
OWN_CLASS = 64
CLASSES = 256
HIDDEN = 24
WINDOW = 24
SAMPLE_TEXTS = 3000
#: Texts scored together.  They are of similar length, as few long ones among short ones run nearly alone.
SIDE_BY_SIDE = 1024
_WORD = ~byte_class((0x09, 0x0D), (0x20, 0x20))


def tokens(texts: list[bytes]):
    """Word hashes, endings (last two bytes) and words per text, by block."""
    for low, high in blocks(texts):
        data = np.frombuffer(b" ".join([b"", *texts[low:high], b""]).lower(), np.uint8)
        starts, ends = runs(data, _WORD)
        begins = np.cumsum([1] + [len(t) + 1 for t in texts[low:high]])
        sizes = np.diff(np.searchsorted(starts, begins))
        before_last = np.where(ends - starts > 1, data[ends - 2], 0).astype(np.int32)
        yield span_hashes(data, starts, ends), before_last << 8 | data[ends - 1], sizes


class Vocabulary:
    """Counts and classes of tokens; class 0 is the end of a text."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, endings: np.ndarray, mass: np.ndarray,
                 kinds: np.ndarray, n_texts: int):
        """Head words with counts and endings; per ending (of 65536) the number
        of occurrences and of distinct words."""
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.class_of = np.full(len(words), -1, dtype=np.int16)
        common = np.lexsort((self.words, -self.counts))[:OWN_CLASS]
        self.class_of[common] = np.arange(1, len(common) + 1)
        mass, kinds = mass.astype(float), kinds.astype(float)
        np.subtract.at(mass, endings[order][common], self.counts[common])
        np.subtract.at(kinds, endings[order][common], 1)
        self.by_ending = np.full(65536, CLASSES - 1, dtype=np.int16)
        top = np.argsort(-mass, kind="stable")[:CLASSES - 2 - OWN_CLASS]
        self.by_ending[top] = np.arange(OWN_CLASS + 1, CLASSES - 1)
        total = np.bincount(self.by_ending, mass, CLASSES) + 0.5 * np.bincount(self.by_ending, kinds, CLASSES)
        total[1:len(common) + 1] += self.counts[common] + 0.5
        total[0] = n_texts + 0.5
        #: Mass of a class's words and of one unknown word.
        self.class_mass = total + 0.5

    def look_up(self, hashes: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Class and count of each word; the count is -1 outside the head."""
        classes = self.by_ending[endings]
        if not len(self.words):
            return classes, np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        known = self.words[at] == hashes
        own = np.where(known, self.class_of[at], -1)
        return np.where(own >= 0, own, classes), np.where(known, self.counts[at], -1)


def _sigmoid(x):
    return 0.5 * np.tanh(0.5 * x) + 0.5


class GatedModel:
    """Gated recurrent unit over classes with a softmax over groups of classes
    and one over the classes of each group."""

    def __init__(self, share: np.ndarray, seed: int = 3):
        rng, n, h = np.random.default_rng(seed), len(share), HIDDEN
        draw = lambda *shape: (rng.standard_normal(shape) * 0.1).astype(np.float32)
        #: Classes of a group, which follow each other.
        self.width = math.isqrt(n - 1) + 1
        of_group = np.add.reduceat(share, np.arange(0, n, self.width))
        self.params = {"x": draw(n, 3 * h), "u": draw(h, 3 * h),
                       "group": draw(h, len(of_group)), "group_bias": np.log(of_group).astype(np.float32),
                       "class": draw(h, n), "class_bias": np.log(share).astype(np.float32)}
        self.moments = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in self.params.items()}
        self.updates = 0

    def weights(self) -> np.ndarray:
        return np.concatenate([v.ravel() for v in self.params.values()])

    def set_weights(self, flat: np.ndarray) -> None:
        cuts = np.cumsum([v.size for v in self.params.values()])[:-1]
        for (name, old), new in zip(list(self.params.items()), np.split(flat.astype(np.float32), cuts)):
            self.params[name] = new.reshape(old.shape)

    def run(self, state: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, list]:
        """States after each of the window's inputs (time, text), and what the
        backward pass needs."""
        h, tape, states = HIDDEN, [], []
        x, u = self.params["x"], self.params["u"]
        for step in before:
            given, past = x[step], state @ u
            gates = _sigmoid(given[:, :2 * h] + past[:, :2 * h])
            reset, keep = gates[:, :h], gates[:, h:]
            new = np.tanh(given[:, 2 * h:] + reset * past[:, 2 * h:])
            tape.append((state, reset, keep, new, past[:, 2 * h:]))
            state = new + keep * (state - new)
            states.append(state)
        return np.stack(states), tape

    def choices(self, states: np.ndarray, target: np.ndarray):
        """The choices that lead to the targets, first of all groups, then of
        each group's classes: (rows, weights' name, their columns, log-chances
        by column and row, the column chosen by each row)."""
        group = target // self.width
        order = np.argsort(group, kind="stable")
        parts = [(slice(None), "group", slice(None), group)]
        for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
            first = int(group[rows[0]]) * self.width if len(rows) else 0
            parts.append((rows, "class", slice(first, first + self.width), target[rows] - first))
        for rows, name, columns, chosen in parts:
            # Columns come first, as sums over a short last axis are slow.
            scores = self.params[name][:, columns].T @ states[rows].T + self.params[f"{name}_bias"][columns][:, None]
            scores -= scores.max(axis=0)
            scores -= np.log(np.exp(scores).sum(axis=0))
            yield rows, name, columns, scores, chosen

    def log_chance(self, states: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log-probability of each target class."""
        out = np.zeros(len(target), dtype=np.float32)
        for rows, _, _, scores, chosen in self.choices(states, target):
            out[rows] += scores[chosen, np.arange(len(chosen))]
        return out

    def slopes(self, before, target, live, states, tape) -> dict[str, np.ndarray]:
        """Gradient of the window's mean loss."""
        h, (steps, n) = HIDDEN, before.shape
        alive = np.flatnonzero(live)
        flat = states.reshape(-1, h)[alive]
        out = {name: np.zeros_like(self.params[name]) for name in self.params if name != "x"}
        pull = np.zeros_like(flat)
        for rows, name, columns, scores, chosen in self.choices(flat, target.ravel()[alive]):
            error = np.exp(scores)
            error[chosen, np.arange(len(chosen))] -= 1
            error /= len(alive)
            out[name][:, columns] += (error @ flat[rows]).T
            out[f"{name}_bias"][columns] += error.sum(axis=1)
            pull[rows] += (self.params[name][:, columns] @ error).T
        back = np.zeros((steps * n, h), dtype=np.float32)
        back[alive] = pull
        back = back.reshape(steps, n, h)
        # Slopes of what each gate gets from its input and from the state before.
        given, held = (np.empty((steps, n, 3 * h), np.float32) for _ in range(2))
        later, turned = np.zeros((n, h), np.float32), np.ascontiguousarray(self.params["u"].T)
        for t in range(steps - 1, -1, -1):
            state, reset, keep, new, past = tape[t]
            grad = back[t] + later
            d_new = grad * (1 - keep) * (1 - new * new)
            given[t, :, :h] = d_new * past * reset * (1 - reset)
            given[t, :, h:2 * h] = grad * (state - new) * keep * (1 - keep)
            given[t, :, 2 * h:] = d_new
            held[t] = given[t]
            held[t, :, 2 * h:] *= reset
            later = grad * keep + held[t] @ turned
        from_states = np.concatenate([tape[0][0][None], states[:-1]]).reshape(-1, h)
        out["u"] = from_states.T @ held.reshape(-1, 3 * h)
        order = np.argsort(before, axis=None, kind="stable")
        inputs = before.ravel()[order]
        first = np.flatnonzero(np.diff(inputs, prepend=-1))
        out["x"] = np.zeros_like(self.params["x"])
        out["x"][inputs[first]] = np.add.reduceat(given.reshape(-1, 3 * h)[order], first, axis=0)
        return out

    def fit(self, texts: list[np.ndarray], passes: int = 2, side_by_side: int = 64, rate: float = 0.01) -> "GatedModel":
        """Adam over windows; each text is read whole, its state carried on.
        A further call goes on where the last one ended."""
        texts = sorted(texts, key=len, reverse=True)
        groups = [texts[i:i + side_by_side] for i in range(0, len(texts), side_by_side)]
        order = np.random.default_rng(1)
        for _ in range(passes):
            for g in order.permutation(len(groups)):
                for before, target, live, state in windows(groups[g]):
                    states, tape = self.run(state(), before)
                    self.updates += 1
                    for name, slope in self.slopes(before, target, live, states, tape).items():
                        mean, square = self.moments[name]
                        mean += 0.1 * (slope - mean)
                        square += 0.01 * (slope * slope - square)
                        self.params[name] -= rate * (mean / (1 - 0.9 ** self.updates)) / (
                            np.sqrt(square / (1 - 0.99 ** self.updates)) + 1e-6)
                    state(states[-1])
        return self

    def score(self, texts: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each text's classes, end included."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        out = np.zeros(len(texts))
        for first in range(0, len(order), SIDE_BY_SIDE):
            group = order[first:first + SIDE_BY_SIDE]
            for before, target, live, state in windows([texts[i] for i in group]):
                states, _ = self.run(state(), before)
                chance = self.log_chance(states.reshape(-1, HIDDEN), target.ravel()).reshape(live.shape)
                out[group[:live.shape[1]]] += np.where(live, chance, 0).sum(axis=0, dtype=np.float64)
                state(states[-1])
        return out


def windows(texts: list[np.ndarray]):
    """(inputs, targets, live, state) of consecutive windows over texts that are
    sorted from long to short; texts that have ended leave.  ``state()`` gives
    the state to start from and ``state(new)`` hands one on."""
    sizes = np.array([len(t) for t in texts])
    held = np.zeros((len(texts), HIDDEN), dtype=np.float32)

    def state(new=None):
        nonlocal held
        held = held if new is None else new
        return held

    for first in range(0, int(sizes.max(initial=0)), WINDOW):
        n = int(np.searchsorted(-sizes, -first, "left"))
        held = held[:n]
        steps = min(WINDOW, int(sizes[0]) - first)
        target = np.zeros((n, steps + 1), dtype=np.int16)
        for i, text in enumerate(texts[:n]):
            part = text[max(0, first - 1):first + steps]
            target[i, first == 0:(first == 0) + len(part)] = part
        live = np.arange(first, first + steps)[:, None] < sizes[:n]
        yield target.T[:-1], target.T[1:], live, state


def _class_sequences(texts: list[bytes], vocabulary: Vocabulary):
    """Per text its classes with the end's, then hashes and head counts."""
    for hashes, endings, sizes in tokens(texts):
        classes, counts = vocabulary.look_up(hashes, endings)
        cuts = np.cumsum(sizes)[:-1]
        for c, h, n in zip(np.split(classes, cuts), np.split(hashes, cuts), np.split(counts, cuts)):
            yield np.append(c, 0).astype(np.int16), h, n


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text",
                sample_texts: int = SAMPLE_TEXTS) -> DataFrame:
    """``key``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and
    ``score`` of every row of ``docs``, learned from ``training``.

    ``base_score`` is the log10 probability under smoothed word counts alone,
    ``score`` under the model.  Null texts count as empty and have one token,
    the end.  An empty training table leaves smoothing and an untrained network."""
    spark = docs.sparkSession
    folder = output_dir(spark, "language-model")
    # Drawn by the whole row, so that copies of one text are not all taken together.
    draw = F.pmod(F.xxhash64(*training.columns, F.lit(5)), F.lit(1 << 30)) / F.lit(1 << 30)
    drawn = training.select(F.coalesce(F.col(text), F.lit("")).alias("text"), draw.alias("draw"))
    training = drawn.select("text")

    def count(batches):
        for batch in slices(batches, 4096):
            found = list(tokens(utf8(batch.column("text"))))
            words, first, n = np.unique(np.concatenate([f[0] for f in found]), return_index=True, return_counts=True)
            endings = np.concatenate([f[1] for f in found])[first]
            yield pa.RecordBatch.from_pydict({"word": pa.array(words.view(np.int64)), "ending": pa.array(endings),
                                              "n": pa.array(n)})

    counts = write_parquet(training.mapInArrow(count, "word long, ending int, n long").groupBy("word").agg(
        F.min("ending").alias("ending"), F.sum("n").alias("n")), f"{folder}/counts")
    n_texts = training.count()
    endings = counts.groupBy("ending").agg(F.sum("n").alias("mass"), F.count(F.lit(1)).alias("kinds")).toArrow()
    mass, kinds = np.zeros(65536), np.zeros(65536)
    mass[endings["ending"].to_numpy()], kinds[endings["ending"].to_numpy()] = endings["mass"], endings["kinds"]
    train_tokens, distinct = int(mass.sum()) + n_texts, int(kinds.sum()) + (n_texts > 0)

    # The least count whose words still fit into the head.
    spread = sorted(((r["n"], r["count"]) for r in counts.groupBy("n").count().collect()), reverse=True)
    least, held = 1 << 62, 0
    for n, words in spread:
        if held + words > HEAD_WORDS:
            break
        least, held = n, held + words
    head = counts.filter(F.col("n") >= least).toArrow()
    vocabulary = Vocabulary(head["word"].to_numpy().view(np.uint64), head["n"].to_numpy(), head["ending"].to_numpy(),
                            mass, kinds, n_texts)
    shared = spark.sparkContext.broadcast(vocabulary)

    def sequences(batches):
        for batch in batches:
            rows = _class_sequences(utf8(batch.column("text")), shared.value)
            yield pa.RecordBatch.from_pydict({"classes": pa.array([c.tobytes() for c, _, _ in rows], pa.binary())})

    sample = (drawn.filter(F.col("draw") < sample_texts / max(1, n_texts)).select("text").mapInArrow(sequences, "classes binary")
              .orderBy("classes").toArrow())
    model = GatedModel(vocabulary.class_mass / vocabulary.class_mass.sum()).fit(
        [np.frombuffer(c, np.int16) for c in sample["classes"].to_pylist()])
    start = spark.sparkContext.broadcast(model)

    def train(batches):
        own, n_tokens = copy.deepcopy(start.value), 0
        for batch in batches:
            texts = [c for c, _, _ in _class_sequences(utf8(batch.column("text")), shared.value)]
            own.fit(texts, passes=1, side_by_side=256, rate=0.005)
            n_tokens += sum(len(t) for t in texts)
        if n_tokens:
            weights = own.weights().astype(float)
            yield pa.RecordBatch.from_pydict({
                "place": pa.array(np.arange(len(weights))), "total": pa.array(weights * n_tokens),
                "n": pa.array(np.full(len(weights), n_tokens))})

    means = (training.mapInArrow(train, "place long, total double, n long").groupBy("place")
             .agg((F.sum("total") / F.sum("n")).alias("mean")).orderBy("place").toArrow())
    if means.num_rows:
        # Rounded, as the order of the sums may vary.
        model = copy.deepcopy(model)
        model.set_weights(means["mean"].to_numpy().round(6))
    network = spark.sparkContext.broadcast(model)
    end_log, unseen = math.log10(n_texts + 0.5), math.log10(0.5)
    schema = ("n_tokens long, n_known long, logs double, chance double, "
              "rare array<struct<word:long,n:long>>")

    def score(batches):
        for batch in batches:
            classes, out = [], {"n_tokens": [], "n_known": [], "logs": [], "rare": []}
            for c, hashes, n in _class_sequences(utf8(batch.column("text")), shared.value):
                classes.append(c)
                known = n >= 0
                rare, times = np.unique(hashes[~known], return_counts=True)
                out["n_tokens"].append(len(c))
                out["n_known"].append(int(known.sum()) + (n_texts > 0))
                out["logs"].append(float(np.log10(n[known] + 0.5).sum()) + end_log)
                out["rare"].append([{"word": w, "n": t} for w, t in zip(rare.view(np.int64).tolist(), times.tolist())])
            size = np.log10(shared.value.class_mass)
            chance = network.value.score(classes) / math.log(10) - np.array([size[c].sum() for c in classes])
            yield pa.RecordBatch.from_pydict({"key": batch.column("key"), "chance": pa.array(chance)} | {
                name: pa.array(v, _RARE if name == "rare" else None) for name, v in out.items()}).select(
                    ["key", "n_tokens", "n_known", "logs", "chance", "rare"])

    narrow = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    scored = write_parquet(
        narrow.mapInArrow(score, f"key {docs.schema[key].dataType.simpleString()}, {schema}")
        .withColumn("place", F.monotonically_increasing_id()), f"{folder}/scored")
    # Words outside the head get their counts from the full table.
    rare = scored.select("place", F.inline("rare").alias("word", "times"))
    found = (rare.join(counts.select("word", "n"), "word", "left").groupBy("place").agg(
        F.sum(F.col("times") * F.when(F.col("n").isNull(), unseen).otherwise(F.log10(F.col("n") + 0.5))).alias("rare_logs"),
        F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("rare_known")))
    logs = F.col("logs") + F.coalesce("rare_logs", F.lit(0.0))
    total = math.log10(train_tokens + 0.5 * (distinct + 1))
    return scored.drop("rare").join(found, "place", "left").select(
        F.col("key").alias(key), "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * total).alias("base_score"), (logs + F.col("chance")).alias("score"))


_RARE = pa.list_(pa.struct([("word", pa.int64()), ("n", pa.int64())]))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's log-likelihood, learned outside the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    held = fold("doc_id", 5, 1)
    scores = score_texts(docs, docs.filter(~held))
    return scores.select("doc_id", held.alias("held_out"), *scores.columns[1:])
