import struct
import tracemalloc
import zlib

import numpy as np
import pytest
from tessera.operators import softmax
from tessera.plans.photos import import_image_folder


def _png(pixels: np.ndarray, filt: int = 0) -> bytes:
    """Encode a tiny 8-bit gray or RGB PNG for the test (no library needed)."""
    h, w = pixels.shape[:2]
    ch = 1 if pixels.ndim == 2 else pixels.shape[2]
    color = 0 if ch == 1 else 2
    rows = pixels.reshape(h, w * ch).astype(np.int32)
    raw = b""
    prev = np.zeros(w * ch, dtype=np.int32)
    for r in rows:
        if filt == 2:
            raw += bytes([2]) + ((r - prev) & 0xFF).astype(np.uint8).tobytes()
        else:
            raw += bytes([0]) + r.astype(np.uint8).tobytes()
        prev = r

    def chunk(kind, body):
        return struct.pack(">I", len(body)) + kind + body + struct.pack(">I", zlib.crc32(kind + body))
    return (b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", struct.pack(">IIBBBBB", w, h, 8, color, 0, 0, 0))
            + chunk(b"IDAT", zlib.compress(raw)) + chunk(b"IEND", b""))


def _frame(spark):
    rng = np.random.default_rng(2)
    rows = [("/data/photos/a/x1.jpg", _png(rng.integers(0, 255, size=(32, 48)).astype(np.uint8))),
            ("/data/photos/a/x2.jpg", _png(rng.integers(0, 255, size=(20, 20, 3)).astype(np.uint8))),
            # made-up corrupt file for the test
            ("/data/photos/a/bad.jpg", b"\x89PNG\r\n\x1a\nbroken")]
    return spark.createDataFrame(rows, "path string, content binary")


def test_softmax_head_learns_rare_classes_and_counts_held_out_rows(spark):
    draw = np.random.default_rng(4)
    rows = [(i, "rare" if i % 50 == 0 else "usual", (draw.normal(0, 0.3, 4) + (2 if i % 50 == 0 else -2)).tolist()) for i in range(1000)]
    frame = spark.createDataFrame(rows, "path long, label string, embedding array<double>")
    logged = softmax.fit_on_balanced_batches(frame.filter("path < 700"), ["rare", "usual"], "label", "embedding", "path", rate=0.1)
    held_out = frame.filter("path >= 700").union(spark.createDataFrame([(2000, "new", [2.0] * 4)], frame.schema))
    assert softmax.held_out_accuracy(held_out, logged, ["rare", "usual"], "label", "embedding")[-1] == pytest.approx(300 / 301)
    assert softmax.held_out_accuracy(frame.limit(0), logged, ["rare", "usual"], "label", "embedding") == [None] * 21


def test_import_image_folder(spark, tmp_path):
    gray, rgb = np.zeros((5, 7), np.uint8), np.zeros((4, 3, 3), np.uint8)
    # made-up files for the test: two good images, cut and empty ones, and files to skip
    files = {"Sun flower!/a b.jpg": _png(gray), "Ros\u00e9/c%20d.JPEG": _png(rgb), "Ros\u00e9/cut.jpg": _png(rgb)[:-5],
             "Sun flower!/empty.jpg": b"", "Sun flower!/x.png": _png(rgb), "root.jpg": _png(rgb),
             "Sun flower!/deeper/y.jpg": _png(rgb)}
    for name, content in files.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    want = [("Ros\u00e9/c%20d.JPEG", "ros ", len(_png(rgb)), 4, 3, 3), ("Sun flower!/a b.jpg", "sun flower ", len(_png(gray)), 5, 7, 1)]
    for i, root in enumerate([f"{tmp_path}/in", f"file://{tmp_path}//in/", f"{tmp_path}/out/../in"]):
        out = f"{tmp_path}/out{i}"
        assert sorted(map(tuple, import_image_folder(spark, root, out).collect())) == want
        bad = {r["path"] for r in spark.read.parquet(f"{out}/quarantine").collect()}
        assert bad == {"Ros\u00e9/cut.jpg", "Sun flower!/empty.jpg"}
