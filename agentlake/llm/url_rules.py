"""Allow and block lists for web addresses, looked up in a sorted array of digests.

A rule names a host and the start of a path; it holds for the host and its
subdomains. Spark hashes and sorts the rules and packs them into three files in the
shared folder: 64-bit digests in ascending order, where each rule's text ends, and
the texts. Every executor gets the files once and maps them into memory, so a list
may be larger than the memory of a task. Addresses are judged in batches: one
vectorised binary search for all the rules that could fit, then a comparison with
the stored texts, as different texts may share a digest.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from agentlake.llm.ranking import best_of_groups
from agentlake.session import materialize, work_path

#: How a stored text begins: with its verdict.
MARKS = {"allow": b"+", "block": b"-"}
#: Rules in one packed row, which passes through the driver on its way to the files.
PACKED = 100_000


@dataclass(frozen=True)
class RuleIndex:
    """Names of the files that executors hold, and the (labels in the host, length of the path) that rules have."""

    digests: str
    ends: str
    texts: str
    shapes: list[tuple[int, int]]


def _digest(text: bytes) -> int:
    return xxhash.xxh64_intdigest(text)


def _packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by digest as a few rows of raw arrays."""
    for batch in batches:
        texts = [mark + rule.encode() for mark, rule in zip(map(MARKS.get, batch.column("verdict").to_pylist()), batch.column("rule").to_pylist())]
        for at in range(0, len(texts), PACKED):
            part = texts[at:at + PACKED]
            keys = batch.column("digest").to_numpy()[at:at + PACKED]
            ends = np.cumsum([len(text) for text in part])
            yield pa.RecordBatch.from_pydict({"first": keys[:1], "digests": [keys.tobytes()], "ends": [ends.tobytes()], "texts": [b"".join(part)]})


def _save(packed: DataFrame, column: str) -> str:
    """Write one column of the packed rows to a file that every executor gets; returns its name."""
    spark = packed.sparkSession
    name = f"url-rules-{column}-{uuid.uuid4().hex}"
    path = work_path(spark, name, unique=False)
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target)
    before = 0
    for row in packed.orderBy("first").select(column).toLocalIterator():
        data = row[0]
        if column == "ends":
            ends = np.frombuffer(data, np.int64) + before
            before, data = int(ends[-1]), ends.tobytes()
        out.write(bytearray(data))
    out.close()
    spark.sparkContext.addFile(path)
    return name


def index_rules(rules: DataFrame) -> RuleIndex:
    """Index rules (host, path, verdict), verdict being ``allow`` or ``block``.

    Hosts are lower-cased (A to Z); a null path counts as empty. Rules without a
    host or with another verdict are left out. Where one host and path is both
    allowed and blocked, it is blocked.
    """
    lower = F.translate("host", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    rules = rules.where("host <> ''").where(F.col("verdict").isin(*MARKS)).select(lower.alias("host"), F.coalesce("path", F.lit("")).alias("path"), "verdict")
    rules = rules.groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct().collect()

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            digests = np.array([_digest(rule.encode()) for rule in batch.column("rule").to_pylist()], np.uint64)
            yield batch.append_column("digest", pa.array(digests.view(np.int64)))

    rows = rules.select(F.concat("host", "path").alias("rule"), "verdict").mapInArrow(hashed, "rule string, verdict string, digest bigint")
    packed = rows.repartitionByRange("digest").sortWithinPartitions("digest").mapInArrow(_packed, "first bigint, digests binary, ends binary, texts binary")
    packed = materialize(packed)
    return RuleIndex(*(_save(packed, column) for column in ("digests", "ends", "texts")), sorted(map(tuple, shapes)))


def _mapped(name: str, kind: type) -> np.ndarray:
    try:
        return np.memmap(SparkFiles.get(name), kind, "r")
    except ValueError:  # an empty file cannot be mapped
        return np.zeros(0, kind)


def _fitting(hosts: list[str], paths: list[str], shapes: list[tuple[int, int]]) -> tuple[list[int], list[bytes]]:
    """(row, rule text) for every rule that would fit an address, whether or not there is such a rule."""
    rows, texts = [], []
    for row, (host, path) in enumerate(zip(hosts, paths)):
        if not host:
            continue
        tails, known = {}, host.count(".") + 1
        for labels, length in shapes:
            if labels <= known and length <= len(path):
                if labels not in tails:
                    tails[labels] = host if labels == known else host.split(".", known - labels)[-1]
                rows.append(row)
                texts.append((tails[labels] + path[:length]).encode())
    return rows, texts


def judge_urls(pages: DataFrame, index: RuleIndex, otherwise: str = "allow", url: str = "url") -> DataFrame:
    """The pages with host, path, rule and verdict of their address; columns of these names are replaced.

    The longest rule that fits decides, of equally long ones that with the longer
    host. Without one, ``rule`` is null and ``otherwise`` the verdict. Null addresses
    and those without ``://`` have an empty host and path, which no rule fits.
    """
    added = ["host", "path", "rule", "verdict"]
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 1)
    split = pages.withColumns({
        "host": F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit("")),
        "path": F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", 2), F.lit(""))})
    split = split.select(*(c for c in split.columns if c not in added), "host", "path")

    def judged(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests, ends, stored = _mapped(index.digests, np.int64), _mapped(index.ends, np.int64), _mapped(index.texts, np.uint8)
        for batch in batches:
            rows, texts = _fitting(batch.column("host").to_pylist(), batch.column("path").to_pylist(), index.shapes)
            keys = np.array([_digest(text) for text in texts], np.uint64).view(np.int64)
            at = np.searchsorted(digests, keys)
            open_ = np.flatnonzero(at < len(digests))
            hits = []
            while len(open_ := open_[digests[at[open_]] == keys[open_]]):
                for i in open_:
                    text = stored[ends[at[i] - 1] if at[i] else 0:ends[at[i]]].tobytes()
                    if text[1:] == texts[i]:
                        hits.append((rows[i], len(text.decode()), texts[i].find(b"/") % (1 << 40), text))
                at[open_] += 1
                open_ = open_[at[open_] < len(digests)]
            row, length, host_length = (np.array([hit[i] for hit in hits], np.int64) for i in range(3))
            rule, verdict = [None] * batch.num_rows, [otherwise] * batch.num_rows
            for i in best_of_groups(row, length, -host_length, 1):
                text = hits[i][3]
                rule[row[i]], verdict[row[i]] = text[1:].decode(), "block" if text[:1] == MARKS["block"] else "allow"
            yield batch.append_column("rule", pa.array(rule, pa.string())).append_column("verdict", pa.array(verdict, pa.string()))

    return split.mapInArrow(judged, StructType([*split.schema.fields, StructField("rule", StringType()), StructField("verdict", StringType())]))
