"""Find exact copies of texts with an extendible-hash index on shared files.

Texts are hashed to 64 bits, and the leading bits of a hash name a slot of the
directory. A bucket begins with the slots that agree in the directory's first
bits. While it is overfull, the directory doubles and the bucket is split by one bit more.
All loads are known from a first pass, so every text moves once, to its final place.

Each owner task has a range of keys, in whole buckets. It chains the texts that
share a hash, compares them byte by byte, and writes its part of the index: for
each row its hash, its place among its copies and their number. A key whose copies
alone overfill a bucket can't be split by further bits. Its rows are dealt to several owners,
and their findings are added up at the end.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellpress.llm.steps import discard, written
from cellpress.workspace import run_root

#: Bytes of text for an owner task, about; small corpora have as many owners as the session has shuffle partitions.
OWNER_BYTES = 1 << 30

#: How often the directory may double to split overfull buckets.
DOUBLINGS = 3

#: What a row weighs beside its text.
_ROW_BYTES = 64

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


#: What ``copy_report`` returns, as SQL over the table ``documents``, where no two rows share an id.
COPY_REPORT_SQL = f"""
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = max(doc_id) OVER same AS kept, sha256(lowered) AS text_sha256
FROM (SELECT doc_id, translate(coalesce(text, ''), '{_UPPER}', '{_UPPER.lower()}') AS lowered FROM documents)
WINDOW same AS (PARTITION BY lowered)
"""


def lowered(text: Column) -> Column:
    """A text with A to Z in lower case and all else as it is; null is an empty text."""
    text = F.coalesce(text, F.lit(""))
    # Without other characters than ASCII, lower() does just that, and faster.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def directory(loads: DataFrame, owners: int, capacity: int) -> tuple[DataFrame, int]:
    """``slot, owner`` for the leading bits of all keys in ``loads`` (``key, load``), and the number of these bits.

    No bucket that can be split is larger than ``capacity``. Owners have neighbouring buckets of about equal load.
    """
    first = (2 * owners - 1).bit_length()
    bits = first + DOUBLINGS
    slots = loads.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("slot")).agg(F.sum("load").alias("load"))
    top, starts = F.shiftright("slot", DOUBLINGS), []
    for spare in range(DOUBLINGS, 0, -1):
        start = F.shiftleft(F.shiftright("slot", spare), spare)
        fits = F.sum("load").over(Window.partitionBy(top, start)) <= capacity
        starts.append(F.when(fits, start))
    buckets = slots.withColumn("bucket", F.coalesce(*starts, "slot"))
    # A few slots for each owner, so one task can add them up in the order of their keys.
    before = F.sum("load").over(Window.orderBy("slot")) - F.col("load")
    buckets = buckets.withColumn("before", before).withColumn("before", F.min("before").over(Window.partitionBy("bucket")))
    total = loads.agg(F.sum("load").alias("total"))
    owner = F.least(F.floor(F.col("before") * F.lit(float(owners)) / F.col("total")), F.lit(owners - 1)).cast("int")
    return buckets.join(F.broadcast(total)).select("slot", owner.alias("owner")), bits


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None,
                owner_bytes: int = OWNER_BYTES) -> DataFrame:
    """The columns ``keep`` of ``docs`` (all by default) with ``keep_id, group_size, kept, text_sha256``.

    Texts are equal when they are identical after lower-casing A to Z; null counts as
    empty. Of equal texts one row is ``kept``, that with the largest id (a whole number), and ``keep_id`` is
    this id. Rows without an id come last, so ``keep_id`` is null only if no copy has
    one. Of rows that tie, one stays. ``text_sha256`` is the digest of the
    lower-cased text. Columns of these names are replaced.
    """
    spark, folder = docs.sparkSession, run_root(docs.sparkSession, "exact-copies")[0]
    added = ("keep_id", "group_size", "kept", "text_sha256")
    keep = [c for c in (docs.columns if keep is None else keep) if c.lower() not in added]
    names = [f"c{i}" for i in range(len(keep))]
    text = F.col(f"`{text_col}`").cast("string")
    key, size = F.xxhash64(lowered(text)), F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + _ROW_BYTES

    loads = written(docs.select(key.alias("key"), size.alias("load")).groupBy("key").agg(F.sum("load").alias("load")), f"{folder}/loads")
    total = loads.agg(F.sum("load")).first()[0] or 0
    owners = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-total // owner_bytes))
    capacity = -(-total // (2 * owners)) or 1
    slots, bits = directory(loads.where(F.col("load") <= capacity), owners, capacity)
    # At most two for each owner, since all loads together are no more than that.
    large = loads.where(F.col("load") > capacity).withColumn("parts", F.least(F.ceil(F.col("load") / capacity), F.lit(owners)))
    large = large.select(F.col("key").alias("large"), "parts", (F.sum("parts").over(Window.orderBy("key")) - F.col("parts")).alias("first"))

    # Rows without an id and with equal texts can stand for one another, so their places may deal them.
    dealt = F.coalesce(F.xxhash64(F.col(f"`{id_col}`").cast("bigint")), F.monotonically_increasing_id())
    rows = docs.select(*[F.col(f"`{c}`").alias(n) for c, n in zip(keep, names)], F.col(f"`{id_col}`").cast("bigint").alias("id"), text.alias("text"),
                       key.alias("key"), dealt.alias("dealt"))
    owner = F.when(F.col("large").isNotNull(), F.pmod(F.col("first") + F.pmod("dealt", "parts"), F.lit(owners))).otherwise(F.col("owner"))
    placed = (rows.join(F.broadcast(slots), F.shiftrightunsigned("key", 64 - bits) == F.col("slot"), "left")
              .join(F.broadcast(large), F.col("key") == F.col("large"), "left")
              .select(*names, "id", "text", "key", F.col("large").isNotNull().alias("split"), F.coalesce(owner, F.lit(0)).cast("int").alias("owner"))
              .repartitionById(owners, "owner").withColumn("text", lowered(F.col("text"))))
    chain = Window.partitionBy("owner", "key", "text").orderBy(F.desc_nulls_last("id"))
    whole = chain.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    index = written(placed.select(*names, "id", "key", "owner", "split", F.row_number().over(chain).alias("place"), F.count(F.lit(1)).over(whole).alias("copies"),
                                  F.first("id").over(whole).alias("last_id"), F.sha2("text", 256).alias("digest")), f"{folder}/index")
    discard(spark, f"{folder}/loads")
    # Texts that several owners have: a row for each owner, told apart by digest now that their bytes have been compared.
    shared = index.where("split and place = 1").groupBy(F.col("key").alias("_key"), F.col("digest").alias("_digest")).agg(
        F.sum("copies").alias("_copies"), F.max(F.struct("id", "owner")).alias("_last"))
    found = index.join(F.broadcast(shared), F.col("split") & (F.col("key") == F.col("_key")) & (F.col("digest") == F.col("_digest")), "left")
    return found.select(
        *[F.col(n).alias(c) for c, n in zip(keep, names)], F.when(F.col("split"), F.col("_last.id")).otherwise(F.col("last_id")).alias("keep_id"),
        F.coalesce("_copies", "copies").alias("group_size"), ((F.col("place") == 1) & (~F.col("split") | (F.col("owner") == F.col("_last.owner")))).alias("kept"),
        F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, that with the largest id. All columns stay as they are."""
    marked = mark_copies(docs.select(F.struct("*").alias("_all"), F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text")), "_id", "_text", ["_all"])
    return marked.where("kept").select("_all.*")


def copy_report(spark: SparkSession, root: str) -> DataFrame:
    """For each document the copy that stays, the number of copies and a digest of the text in lower case."""
    return mark_copies(spark.read.parquet(f"{root}/documents.parquet"), keep=["doc_id"])
