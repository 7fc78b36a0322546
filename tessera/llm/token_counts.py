"""Token counts by field and section from one encoding of each document.

A document's fields are joined by line breaks and encoded once, as in training.
The tokens' byte spans are then joined to the sections' (the lines of each
field, break included).  A token that crosses a boundary belongs to the section
that holds most of its bytes, the earlier one on a tie; so the sections' counts
always add up to the document's.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tokenizer import ByteTokenizer
from tessera.tables import read_table


def allocate(token_ends: np.ndarray, section_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Tokens per section, and how many of them cross into or out of it."""
    n = len(section_ends)
    starts = np.concatenate([[0], token_ends[:-1]])
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    owner = first.copy()
    for t in np.flatnonzero(first != last).tolist():
        inner = np.clip(section_ends[first[t]:last[t]], starts[t], token_ends[t])
        held = np.diff(np.concatenate([[starts[t]], inner, [token_ends[t]]]))
        owner[t] = first[t] + int(np.argmax(held))
    return np.bincount(owner, minlength=n), np.bincount(owner[first != last], minlength=n)


def count_tokens(docs: DataFrame, key: str, fields: list[str], tokenizer: ByteTokenizer) -> DataFrame:
    """One row per section: ``key``, ``field``, ``section`` (from 0 in each
    field), ``char_begin``, ``char_end`` (in the field), ``n_tokens`` and
    ``n_crossing``, those of them that reach into a neighbouring section.

    A null field counts as empty; an empty field is one section, and one that
    is alone in its document has no tokens.  Repeated rows give repeated counts."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    types = "section array<int>, field array<string>, char_begin array<int>, char_end array<int>, " \
            "n_tokens array<int>, n_crossing array<int>"

    def count(batches):
        for batch in batches:
            texts = [[t or "" for t in batch.column(f"f{i}").to_pylist()] for i in range(len(fields))]
            out: dict[str, list] = {c.split()[0]: [] for c in types.split(", ")}
            for values in zip(*texts):
                document = "\n".join(values)
                sections = [(name, i, line) for name, value in zip(fields, values)
                            for i, line in enumerate((value + "\n").split("\n")[:-1])]
                sizes = np.array([len(line) + 1 for _, _, line in sections])
                ends = np.cumsum([len(line.encode()) + 1 for _, _, line in sections])
                ends[-1] -= 1
                tokens, crossing = allocate(shared.value.ends(document), ends) if document else ([0], [0])
                # Where each section's field begins.
                total = np.cumsum(sizes)
                base = np.maximum.accumulate(np.where([i == 0 for _, i, _ in sections], total - sizes, 0))
                for name, column in (("field", [s[0] for s in sections]), ("section", [s[1] for s in sections]),
                                     ("char_begin", total - sizes - base), ("char_end", total - base - 1),
                                     ("n_tokens", tokens), ("n_crossing", crossing)):
                    out[name].append(column)
            yield pa.RecordBatch.from_pydict({"key": batch.column("key")} | {
                name: pa.array(column, pa.list_(pa.string() if name == "field" else pa.int32()))
                for name, column in out.items()})

    narrow = docs.select(F.col(key).alias("key"), *[F.col(f).cast("string").alias(f"f{i}") for i, f in enumerate(fields)])
    counted = narrow.mapInArrow(count, f"key {docs.schema[key].dataType.simpleString()}, {types}")
    names = ["field", "section", "char_begin", "char_end", "n_tokens", "n_crossing"]
    return counted.select(F.col("key").alias(key), F.inline(F.arrays_zip(*names)))


def section_token_counts(spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Tokens of every line of every document, each document encoded once."""
    docs = read_table(spark, tables_dir, "documents")
    return count_tokens(docs, "doc_id", ["text"], ByteTokenizer(tokenizer_path))
