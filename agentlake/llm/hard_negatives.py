"""Hard negatives for contrastive training: close to an anchor, but of another label.

Vectors are rotated and stored as one bit a dimension, with the length of their
projection on that code and of what the code leaves out. For an anchor, popcounts
over the bit planes of its rotated vector give its product with every code. The
Cauchy-Schwarz inequality bounds the part outside the code, so each row has an
interval that certainly holds its score. Only rows whose interval can still reach a
place in the result are scored, in whole numbers.

Anchors are taken in blocks of a fixed size; each block is compared with all rows
where these lie, and tasks return their best few per anchor.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from agentlake.llm.ranking import best_of_groups
from agentlake.session import materialize, work_path

#: Anchors that are compared with all rows in one pass.
BLOCK = 2048
#: Bits to which an anchor's rotated components are rounded.
PLANES = 6
#: Pairs of rows and anchors whose intervals are held at once.
PAIRS = 1 << 19
#: A score window without limits.
ANY = np.iinfo(np.int64).min // 4, np.iinfo(np.int64).max // 4


def rotation(size: int) -> np.ndarray:
    """A fixed random rotation; it spreads every vector evenly over the dimensions."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((size, size)))[0]


def _bits(flags: np.ndarray) -> np.ndarray:
    """Rows of flags packed into 64-bit words."""
    padded = np.zeros((len(flags), -(-flags.shape[1] // 64) * 64), bool)
    padded[:, :flags.shape[1]] = flags
    return np.packbits(padded, axis=1).view(np.uint64)


def code_vectors(rows: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, label, vector, code, along, beside) of all rows that can take part, from (vec_id, label, embedding).

    A component x becomes floor(scale * x). Left out are rows with a null id, label
    or vector, with a null or non-finite component, and rows of another length than
    most. ``along`` is the projection on the code's direction, ``beside`` the length
    of the rest. Whole components must stay below 2**27 or so, for scores to fit 64 bits.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.select("vec_id", "label", "embedding").dropna().where(finite & (F.size("embedding") > 0))
    usual = rows.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    size = usual.size if usual else 1
    rows = rows.where(F.size("embedding") == size).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
        F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))

    def coded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turn = rotation(size)
        for batch in batches:
            vectors = batch.column("vector").flatten().to_numpy().reshape(-1, size)
            turned = vectors @ turn
            along = np.abs(turned).sum(1) / np.sqrt(size)
            beside = np.sqrt(np.maximum((turned ** 2).sum(1) - along ** 2, 0))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column("vec_id"), "label": batch.column("label"), "vector": [row.tobytes() for row in vectors],
                "code": [row.tobytes() for row in _bits(turned > 0)], "along": along, "beside": beside})

    return rows.mapInArrow(coded, "vec_id bigint, label bigint, vector binary, code binary, along double, beside double")


@dataclass
class Anchors:
    """A block of anchors, ready to be compared: whole vectors, and bit planes of the rotated ones."""

    number: np.ndarray
    label: np.ndarray
    vectors: np.ndarray

    def __post_init__(self) -> None:
        size = self.vectors.shape[1]
        turned = self.vectors @ rotation(size)
        self.length = np.sqrt((turned ** 2).sum(1))
        self.low = turned.min(1)
        self.step = np.maximum(turned.max(1) - self.low, 1e-9) / (2 ** PLANES - 1)
        rounded = np.rint((turned - self.low[:, None]) / self.step[:, None]).astype(np.int64)
        self.total = rounded.sum(1)
        self.error = np.sqrt(((turned - self.low[:, None] - rounded * self.step[:, None]) ** 2).sum(1))
        self.planes = [_bits(rounded >> plane & 1 == 1) for plane in range(PLANES)]

    def intervals(self, code: np.ndarray, along: np.ndarray, beside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score of every (row, anchor)."""
        size = self.vectors.shape[1]
        common = lambda bits: sum(np.bitwise_count(code[:, None, word] & bits[None, :, word]).astype(np.int64) for word in range(code.shape[1]))
        inside = sum(common(plane) << j for j, plane in enumerate(self.planes))
        ones = np.bitwise_count(code).sum(1, dtype=np.int64)[:, None]
        on_code = (self.step * (2 * inside - self.total) + self.low * (2 * ones - size)) / np.sqrt(size)
        off_code = np.sqrt(np.maximum(self.length ** 2 - np.maximum(np.abs(on_code) - self.error, 0) ** 2, 0))
        middle = along[:, None] * on_code
        # The last term covers rounding in this computation itself.
        reach = along[:, None] * self.error + off_code * beside[:, None] + 1e-6 * (1 + along[:, None] * self.length)
        return middle - reach, middle + reach


def _nearest(batches: Iterable[pa.RecordBatch], anchors: Anchors, low: np.ndarray, high: np.ndarray, same: bool, k: int, pairs: int) -> Iterator[pa.RecordBatch]:
    """The task's best ``k`` rows of the same or of other labels for every anchor and score window (low, high).

    At most ``pairs`` rows and anchors are compared at once.
    """
    windows = low.shape[1]
    best = np.full((len(anchors.number), windows), ANY[0])
    group, score, number = (np.zeros(0, np.int64) for _ in range(3))
    step = max(1, pairs // max(1, len(anchors.number)))
    for batch in batches:
        for at in range(0, batch.num_rows, step):
            rows = batch.slice(at, step)
            raw = lambda name, kind: np.frombuffer(b"".join(rows.column(name).to_pylist()), kind).reshape(rows.num_rows, -1)
            ids, vectors = rows.column("vec_id").to_numpy(), raw("vector", np.int64)
            least, most = anchors.intervals(raw("code", np.uint64), rows.column("along").to_numpy(), rows.column("beside").to_numpy())
            fits = (rows.column("label").to_numpy()[:, None] == anchors.label) == same
            fits &= ids[:, None] != anchors.number
            reaches = np.zeros_like(fits)
            for j in range(windows):
                reaches |= (most >= np.maximum(low[:, j], best[:, j])) & (least <= high[:, j])
            row, anchor = np.nonzero(fits & reaches)
            exact = np.concatenate([np.einsum("ij,ij->i", vectors[row[i:i + pairs // 8]], anchors.vectors[anchor[i:i + pairs // 8]])
                                    for i in range(0, len(row), pairs // 8)] or [np.zeros(0, np.int64)])
            for j in range(windows):
                inside = (exact >= np.maximum(low[anchor, j], best[anchor, j])) & (exact <= high[anchor, j])
                group = np.concatenate([group, anchor[inside] * windows + j])
                score, number = np.concatenate([score, exact[inside]]), np.concatenate([number, ids[row[inside]]])
            kept = best_of_groups(group, score, number, k)
            group, score, number = group[kept], score[kept], number[kept]
            full = np.flatnonzero(np.bincount(group, minlength=best.size) == k)
            best.flat[full] = score[np.searchsorted(group, full, side="right") - 1]
    yield pa.RecordBatch.from_pydict({"anchor_id": anchors.number[group // windows], "place": group % windows + 1, "other_id": number, "score": score})


def nearest(codes: DataFrame, anchors: Anchors, low: np.ndarray, high: np.ndarray, same: bool, k: int) -> DataFrame:
    """(anchor_id, place, other_id, score, rank): the best ``k`` rows of all for every anchor and window, ``place`` being the window's number from 1."""
    shared = codes.sparkSession.sparkContext.broadcast((anchors, low, high))
    found = codes.mapInArrow(lambda batches: _nearest(batches, *shared.value, same, k, PAIRS), "anchor_id bigint, place bigint, other_id bigint, score bigint")
    ranked = F.row_number().over(Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "other_id"))
    return found.withColumn("rank", ranked).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100) -> DataFrame:
    """Hard negatives of each anchor and each of its nearest positives, from (vec_id, label, embedding).

    Positives are the anchor's best rows of the same label. A negative has another
    label and a score between ``least`` and ``most`` percent of the positive's; the
    best ones are returned, with their rank. Higher scores come first, equal ones by
    smaller id. Rows that cannot take part are named in ``code_vectors``. Ids are
    unique; rows that repeat one are ranked as rows of their own.
    """
    spark = rows.sparkSession
    codes = materialize(code_vectors(rows))
    chosen = codes.where(is_anchor)
    blocks = -(-chosen.count() // BLOCK)
    path = work_path(spark, "hard_negatives")
    columns = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
    spark.createDataFrame([], columns).write.parquet(path)
    for block in range(blocks):
        part = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).select("vec_id", "label", "vector").toArrow().combine_chunks()
        if not part.num_rows:
            continue
        vectors = np.frombuffer(b"".join(part.column("vector").to_pylist()), np.int64).reshape(part.num_rows, -1)
        anchors = Anchors(part.column("vec_id").to_numpy(), part.column("label").to_numpy(), vectors)
        every = np.zeros((part.num_rows, 1), np.int64)
        friends = nearest(codes, anchors, every + ANY[0], every + ANY[1], True, positives).toArrow()
        order = np.argsort(anchors.number, kind="stable")
        anchor = order[np.searchsorted(anchors.number[order], friends.column("anchor_id").to_numpy())]
        place, score = friends.column("rank").to_numpy() - 1, friends.column("score").to_numpy()
        low, high = np.full((part.num_rows, positives), ANY[1]), np.full((part.num_rows, positives), ANY[0])
        low[anchor, place], high[anchor, place] = -(-least * score // 100), most * score // 100
        others = nearest(codes, anchors, low, high, False, negatives).select("anchor_id", "place", "rank", F.col("other_id").alias("negative_id"), F.col("score").alias("negative_score"))
        known = spark.createDataFrame(friends.select(["anchor_id", "rank", "other_id", "score"]).rename_columns(["anchor_id", "place", "positive_id", "positive_score"]))
        others.join(known, ["anchor_id", "place"]).select(
            "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").write.mode("append").parquet(path)
    return spark.read.schema(columns).parquet(path)
