"""A recurrent classifier over token ids and one closing vector.

The network reads an example's token ids in order, then its vector (an image
embedding), and picks a class from its last state.  It is trained where the rows
are: in each pass every task goes through its own rows in small batches, starting
from the same weights, and the tasks' weights are averaged by their numbers of
rows.  Only weights travel, cut into pieces that are summed in parallel; their
size is set by the parameters, not by the data.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Token ids beyond this many share rows of the token table.
TOKEN_ROWS = 1 << 15
TOKEN_WIDTH, HIDDEN = 32, 64
BATCH, RATE = 32, 0.004
#: Least rows per task, so that few rows are not spread over many averaged models.
TASK_ROWS = 2500
#: Weights summed in one group.
PIECE = 1 << 16


def _sigmoid(x):
    return 1 / (1 + np.exp(-x))


class SequenceModel:
    """Weights of a gated recurrent network, as named float32 arrays."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def new(cls, n_tokens: int, vector_width: int, n_classes: int, seed: int = 11) -> SequenceModel:
        draw = np.random.default_rng(seed)
        normal = lambda *shape: draw.normal(0, shape[0] ** -0.5, shape).astype(np.float32)
        return cls({
            "tokens": draw.normal(0, 0.3, (min(n_tokens, TOKEN_ROWS) + 1, TOKEN_WIDTH)).astype(np.float32),
            "vector": normal(vector_width, TOKEN_WIDTH), "read": normal(TOKEN_WIDTH, 3 * HIDDEN),
            "keep": normal(HIDDEN, 3 * HIDDEN), "bias": np.zeros(3 * HIDDEN, np.float32),
            "choose": normal(HIDDEN, n_classes), "prior": np.zeros(n_classes, np.float32)})

    def _inputs(self, ids: np.ndarray, vectors: np.ndarray):
        """Token rows (0: no token) without columns that are empty throughout, and vectors of length one."""
        ids = ids[:, (ids > 0).any(axis=0)]
        rows = np.where(ids > 0, (ids - 1) % (len(self.weights["tokens"]) - 1) + 1, 0)
        return rows, vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)

    def _run(self, rows: np.ndarray, vectors: np.ndarray):
        """The last state, and what each step needs on the way back."""
        w = self.weights
        x = np.concatenate([w["tokens"][rows], (vectors @ w["vector"])[:, None]], axis=1)
        live = np.concatenate([rows > 0, np.ones((len(rows), 1), bool)], axis=1)[..., None]
        read = (x.reshape(-1, TOKEN_WIDTH) @ w["read"] + w["bias"]).reshape(*x.shape[:2], -1)
        state, steps = np.zeros((len(rows), HIDDEN), np.float32), []
        for t in range(x.shape[1]):
            kept = state @ w["keep"]
            gates = _sigmoid(read[:, t, :2 * HIDDEN] + kept[:, :2 * HIDDEN])
            hold, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            fresh = np.tanh(read[:, t, 2 * HIDDEN:] + reset * kept[:, 2 * HIDDEN:])
            steps.append((state, hold, reset, fresh, kept[:, 2 * HIDDEN:]))
            state = np.where(live[:, t], hold * state + (1 - hold) * fresh, state)
        return state, x, live, steps

    def descent(self) -> Descent:
        return Descent(self)

    def scores(self, ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return self._run(*self._inputs(ids, vectors))[0] @ self.weights["choose"] + self.weights["prior"]

    def slopes(self, ids: np.ndarray, vectors: np.ndarray, classes: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross-entropy and its slope in every weight."""
        w = self.weights
        rows, vectors = self._inputs(ids, vectors)
        state, x, live, steps = self._run(rows, vectors)
        scores = state @ w["choose"] + w["prior"]
        scores -= scores.max(axis=1, keepdims=True)
        chance = np.exp(scores)
        chance /= chance.sum(axis=1, keepdims=True)
        at = np.arange(len(rows))
        loss = -np.log(np.maximum(chance[at, classes], 1e-30)).mean()
        chance[at, classes] -= 1
        chance /= len(rows)
        out = {"choose": state.T @ chance, "prior": chance.sum(axis=0), "keep": np.zeros_like(w["keep"])}
        back = chance @ w["choose"].T
        d_read = np.zeros((*x.shape[:2], 3 * HIDDEN), np.float32)
        d_kept = np.empty((len(rows), 3 * HIDDEN), back.dtype)
        keep = np.ascontiguousarray(w["keep"].T)
        for t in reversed(range(x.shape[1])):
            state, hold, reset, fresh, kept = steps[t]
            here = np.where(live[:, t], back, 0)
            d_fresh = here * (1 - hold) * (1 - fresh ** 2)
            d_kept[:, :HIDDEN] = here * (state - fresh) * hold * (1 - hold)
            d_kept[:, HIDDEN:2 * HIDDEN] = d_fresh * kept * reset * (1 - reset)
            d_read[:, t, :2 * HIDDEN], d_read[:, t, 2 * HIDDEN:] = d_kept[:, :2 * HIDDEN], d_fresh
            d_kept[:, 2 * HIDDEN:] = d_fresh * reset
            out["keep"] += state.T @ d_kept
            back = np.where(live[:, t], here * hold + d_kept @ keep, back)
        flat = d_read.reshape(-1, 3 * HIDDEN)
        out["read"], out["bias"] = x.reshape(-1, TOKEN_WIDTH).T @ flat, flat.sum(axis=0)
        d_x = (flat @ w["read"].T).reshape(x.shape)
        out["vector"] = vectors.T @ d_x[:, -1]
        out["tokens"] = np.zeros_like(w["tokens"])
        np.add.at(out["tokens"], rows, np.where(live[:, :-1], d_x[:, :-1], 0))
        return float(loss), out


class Descent:
    """Steps sized by running means of the slopes and of their squares."""
    batch = BATCH

    def __init__(self, model: SequenceModel, rate: float = RATE):
        self.model, self.rate, self.n = model, rate, 0
        self.mean, self.square = ({k: np.zeros_like(v) for k, v in model.weights.items()} for _ in range(2))

    def step(self, ids, vectors, classes) -> float:
        loss, slopes = self.model.slopes(ids, vectors, classes)
        self.n += 1
        for name, slope in slopes.items():
            mean, square = self.mean[name], self.square[name]
            mean += 0.1 * (slope - mean)
            square += 0.001 * (slope ** 2 - square)
            self.model.weights[name] -= self.rate * (mean / (1 - 0.9 ** self.n)) / (
                np.sqrt(square / (1 - 0.999 ** self.n)) + 1e-8)
        return loss


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _flat(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([weights[name].ravel() for name in sorted(weights)])


def _shaped(flat: np.ndarray, like: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    names = sorted(like)
    parts = np.split(flat.astype(np.float32), np.cumsum([like[name].size for name in names])[:-1])
    return {name: part.reshape(like[name].shape) for name, part in zip(names, parts)}


def _add_pieces(rows: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(w, np.float64) for w in rows["weights"])
    return pd.DataFrame({"piece": rows["piece"][:1], "n": [rows["n"].sum()], "weights": [total.tobytes()]})


def train_pass(examples: DataFrame, model: SequenceModel, key: str, number: int, ids: str, vector: str, label: str) -> SequenceModel:
    """The model after one more pass over ``examples``, each partition of which
    is read in an order of its own for every pass ``number``.  The model may be
    of any class with ``weights`` and a ``descent`` that changes them."""
    kind = type(model)
    shared = examples.sparkSession.sparkContext.broadcast(model.weights)

    def learn(batches):
        own = kind({name: w.copy() for name, w in shared.value.items()})
        descent, n = own.descent(), 0
        for batch in batches:
            rows = [_matrix(batch.column("ids")), _matrix(batch.column("vector")), batch.column("label").to_numpy()]
            for at in range(0, batch.num_rows, descent.batch):
                descent.step(*[r[at:at + descent.batch] for r in rows])
            n += batch.num_rows
        flat = _flat(own.weights).astype(np.float64) * n
        if n:
            yield pa.RecordBatch.from_pylist([{"piece": i, "n": n, "weights": flat[at:at + PIECE].tobytes()}
                                              for i, at in enumerate(range(0, len(flat), PIECE))])

    rows = examples.sortWithinPartitions(F.xxhash64(F.lit(number), key), key).select(
        F.col(ids).alias("ids"), F.col(vector).cast("array<float>").alias("vector"), F.col(label).cast("int").alias("label"))
    pieces = "piece long, n long, weights binary"
    added = rows.mapInArrow(learn, pieces).groupBy("piece").applyInPandas(_add_pieces, pieces).orderBy("piece").collect()
    if not added:
        return model
    return kind(_shaped(np.concatenate([np.frombuffer(r["weights"], np.float64) / r["n"] for r in added]), model.weights))


def train(examples: DataFrame, model: SequenceModel, key: str, passes: range, ids: str = "question_ids", vector: str = "embedding",
          label: str = "answer_id", after_pass: Callable[[SequenceModel, int], None] = lambda model, number: None) -> SequenceModel:
    """The model after the numbered ``passes``.  Examples have ids padded with
    zeros to one length, vectors of one length and a class; a pass that a run
    repeats with the same ``model`` reads the same rows in the same order.
    Without examples the model stays as it is."""
    from tessera.session import checkpointed

    parallel = examples.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(parallel, examples.count() // TASK_ROWS))
    spread = checkpointed(examples.select(key, ids, vector, label).repartition(tasks, key))
    for number in passes:
        model = train_pass(spread, model, key, number, ids, vector, label)
        after_pass(model, number)
    return model


def classify(examples: DataFrame, model: SequenceModel, keep: list[str], ids: str = "question_ids", vector: str = "embedding") -> DataFrame:
    """The ``keep`` columns and ``prediction``, the class with the best score."""
    shared = examples.sparkSession.sparkContext.broadcast(model.weights)

    def choose(batches):
        own = SequenceModel(shared.value)
        for batch in batches:
            best = [own.scores(_matrix(part.column("ids")), _matrix(part.column("vector"))).argmax(axis=1)
                    for at in range(0, batch.num_rows, 1024) for part in [batch.slice(at, 1024)]]
            if best:
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in keep], pa.array(np.concatenate(best), pa.int32())],
                                                 [*keep, "prediction"])

    types = ", ".join(f"{c} {examples.schema[c].dataType.simpleString()}" for c in keep)
    return examples.select(*keep, F.col(ids).alias("ids"), F.col(vector).cast("array<float>").alias("vector")).mapInArrow(
        choose, f"{types}, prediction int")


def save_model(spark: SparkSession, model: SequenceModel, passes: int, path: str) -> None:
    """One row per weight array, with the number of passes it has seen."""
    rows = [(name, list(w.shape), bytearray(w.tobytes()), passes) for name, w in model.weights.items()]
    spark.createDataFrame(rows, "name string, shape array<int>, weights binary, passes int").coalesce(1).write.mode(
        "overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> tuple[SequenceModel, int]:
    """A saved model and the number of passes it has seen."""
    weights, passes = load_weights(spark, path)
    return SequenceModel(weights), passes


def load_weights(spark: SparkSession, path: str) -> tuple[dict[str, np.ndarray], int]:
    """The weights that ``save_model`` wrote, and the number of passes."""
    rows = spark.read.parquet(path).collect()
    return {r["name"]: np.frombuffer(bytes(r["weights"]), np.float32).reshape(r["shape"]) for r in rows}, rows[0]["passes"]
