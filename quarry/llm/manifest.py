"""A hash tree over a table, by which any row can be proven unchanged.

Every row is a leaf.  Within a group, runs of neighbouring leaves are hashed
into nodes, those into nodes again, until one is left; the groups' last nodes
form a tree of the same kind whose top is the root.  The levels are stored as
rows that name their parent, and a recursive query climbs them: it collects the
siblings on the way up and hashes a presented row together with them.  The row
is the recorded one if that gives the root.

Leaves of a run share all siblings above it, so they climb as one row.  Nodes
near the top are the parents of very many climbing rows; they are stored in
copies over which those rows spread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import with_global_position
from quarry.session import fresh_folder

#: Neighbouring nodes hashed into one.
FAN_OUT = 16
#: Climbing rows that meet at one copy of a node.
ROWS_PER_COPY = 64
#: Copies of a group's size for its rows to look up.
SPREAD = 64

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Name of the tree over the groups; groups are named ``n`` (null) or ``s`` and their value.
_TOP = "t"

CLIMB_SQL = """
WITH RECURSIVE climb AS (
    SELECT node AS start, folded, X'' AS above, parent, slot, parent_copies, lot,
           hash AS reached, CASE WHEN last_of_group THEN hash END AS subroot
    FROM {starts}
    UNION ALL
    SELECT c.start,
           transform(c.folded, f -> unhex(sha2(lower(hex(concat(
               left(n.kids, 32 * c.slot), f, substr(n.kids, 32 * c.slot + 33)))), 256))),
           concat(c.above, left(n.kids, 32 * c.slot), substr(n.kids, 32 * c.slot + 33)),
           n.parent, n.slot, n.parent_copies, c.lot,
           n.hash, coalesce(c.subroot, CASE WHEN n.last_of_group THEN n.hash END)
    FROM climb c JOIN {nodes} n ON c.parent = n.node AND c.lot % c.parent_copies = n.copy
)
SELECT start, folded, above, reached AS root, subroot FROM climb WHERE parent IS NULL
"""


def lower_ascii(text: str) -> Column:
    """A text column with A to Z, and nothing else, in lower case."""
    return F.translate(F.col(text), _UPPER, _LOWER)


def row_hash(values: Sequence[Column]) -> Column:
    """SHA-256 digest of a row: each value as its length in bytes, a colon and its text; ``-`` for null."""

    def written(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.unhex(F.sha2(F.concat(*map(written, values)).cast("binary"), 256))


def _text(digest: Column | str) -> Column:
    """Digests are stored as bytes; what is hashed and returned is their lower-case hexadecimal text."""
    return F.lower(F.hex(digest))


def _digest(joined: Column | str) -> Column:
    """The node over digests that stand behind one another."""
    return F.unhex(F.sha2(_text(joined).cast("binary"), 256))


def _joined(digests: str) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda a, b: F.concat(a, b))


def _parents(nodes: DataFrame) -> DataFrame:
    """Hash runs of nodes of one level into the nodes of the next."""
    kids = F.array_sort(F.collect_list(F.struct("place", "hash", "reach")))
    runs = nodes.where("width > 1").groupBy("tree", F.expr(f"place div {FAN_OUT}").alias("place"))
    return (
        runs.agg(F.max("height").alias("below"), F.max("width").alias("nodes"), kids.alias("k"))
        .withColumn("kids", _joined("k.hash"))
        .select(
            "tree",
            (F.col("below") + 1).alias("height"),
            "place",
            F.ceil(F.col("nodes") / FAN_OUT).alias("width"),
            _digest("kids").alias("hash"),
            F.aggregate("k.reach", F.lit(0).cast("long"), lambda a, b: a + b).alias("reach"),
            "kids",
        )
    )


def _grow(nodes: DataFrame, folder: str, label: str) -> list[str]:
    """Store all levels above ``nodes``, each from the stored one below; returns their folders."""
    spark, stored = nodes.sparkSession, []
    while (nodes.agg(F.max("width")).first()[0] or 0) > 1:
        stored.append(f"{folder}/{label}-{len(stored)}")
        _parents(nodes).write.parquet(stored[-1])
        nodes = spark.read.parquet(stored[-1])
    return stored


def _numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``place``, from 0 in the given order within each tree, and ``width``, the tree's number of rows."""
    placed = with_global_position(rows, [F.col(c).asc_nulls_first() for c in order], "position")
    spread = F.sequence(F.lit(0), F.lit(SPREAD - 1))
    span = placed.groupBy("tree").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("width"))
    # A tree may hold most rows, so they look up its span in as many copies as it takes to spread them.
    span = span.withColumn("copy", F.explode(spread))
    joined = placed.withColumn("copy", (F.col("position") % SPREAD).cast("int")).join(span, ["tree", "copy"])
    return joined.withColumn("place", F.col("position") - F.col("first")).drop("position", "first", "copy")


def _runs(leaves: DataFrame) -> DataFrame:
    """The first level: runs of placed leaves, each with its hash and its folded ``members``.

    A group's only leaf is a run that isn't hashed again.
    """
    rows = F.array_sort(F.collect_list(F.struct("place", "key", "leaf", "presented")))
    runs = leaves.groupBy("tree", F.expr(f"place div {FAN_OUT}").alias("place")).agg(F.max("width").alias("leaves"), rows.alias("r"))

    def folded(row: Column) -> Column:
        at = (row["place"] % FAN_OUT).cast("int") * 32
        shown = F.coalesce(row["presented"], row["leaf"])
        whole = F.concat(F.substring("kids", F.lit(1), at), shown, F.substring("kids", at + 33, F.length("kids")))
        return F.when(F.col("leaves") > 1, _digest(whole)).otherwise(shown)

    return runs.withColumn("kids", _joined("r.leaf")).select(
        "tree",
        F.lit(1).alias("height"),
        "place",
        F.ceil(F.col("leaves") / FAN_OUT).alias("width"),
        F.when(F.col("leaves") > 1, _digest("kids")).otherwise(F.col("kids")).alias("hash"),
        F.lit(1).cast("long").alias("reach"),
        F.transform("r", lambda row: F.struct(row["key"].alias("key"), row["leaf"].alias("leaf"))).alias("members"),
        F.transform("r", folded).alias("folded"),
    )


def _name(tree: Column | str, height: Column | str, place: Column | str) -> Column:
    return F.concat_ws("/", tree, height, place)


def build_tree(leaves: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Store the hash tree of ``leaves`` below ``folder``; returns its nodes and its runs of leaves.

    ``leaves`` has ``key`` (long), ``group`` (text), ``leaf`` (the recorded
    digest) and ``presented`` (the digest to verify, null for the recorded one).
    Leaves of a group ascend by key, null first, and by digest where keys
    repeat.  Each node names its ``parent``, null at the root, and its ``slot``
    there; ``kids`` holds the digests below it.
    """
    spark = leaves.sparkSession
    tree = F.coalesce(F.concat(F.lit("s"), "group"), F.lit("n"))
    leaves.select(tree.alias("tree"), "key", "leaf", "presented").write.parquet(f"{folder}/leaves")
    _runs(_numbered(spark.read.parquet(f"{folder}/leaves"), ["tree", "key", "leaf"])).write.parquet(f"{folder}/runs")
    runs = spark.read.parquet(f"{folder}/runs")
    base = runs.drop("members", "folded")
    levels = base.withColumn("kids", F.lit(None).cast("binary"))
    if above := _grow(base, folder, "level"):
        levels = levels.unionByName(spark.read.parquet(*above))

    lasts = levels.where("width = 1").select(F.lit(_TOP).alias("tree"), F.col("tree").alias("name"), "hash", "reach")
    _numbered(lasts, ["name"]).withColumn("height", F.lit(0)).write.parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    if above := _grow(groups, folder, "top"):
        levels = levels.unionByName(spark.read.parquet(*above))

    # Only the last node of a group looks up its place among the groups.
    last = (F.col("width") == 1) & (F.col("tree") != _TOP)
    ranks = groups.select("name", F.col("place").alias("rank"), (F.col("width") > 1).alias("many"))
    ranked = levels.withColumn("name", F.when(last, F.col("tree"))).join(ranks, "name", "left")
    over = F.expr(f"coalesce(rank, place) div {FAN_OUT}")
    linked = ranked.select(
        _name("tree", "height", "place").alias("node"),
        F.when(last & F.col("many"), _name(F.lit(_TOP), F.lit(1), over))
        .when(F.col("width") > 1, _name("tree", F.col("height") + 1, over))
        .alias("parent"),
        F.expr(f"int(coalesce(rank, place) % {FAN_OUT})").alias("slot"),
        last.alias("last_of_group"),
        F.ceil(F.col("reach") / ROWS_PER_COPY).alias("copies"),
        "hash",
        "kids",
    )
    copies = linked.where("kids IS NOT NULL").select(F.col("node").alias("parent"), F.col("copies").alias("parent_copies"))
    linked.join(copies, "parent", "left").write.parquet(f"{folder}/nodes")
    named = runs.select(_name("tree", "height", "place").alias("node"), "members", "folded")
    return spark.read.parquet(f"{folder}/nodes"), named


def climb(nodes: DataFrame, runs: DataFrame, folder: str) -> DataFrame:
    """Fold every leaf of a stored tree up to the root.

    Returns ``key``, ``leaf``, ``subroot`` (of its group), ``root``,
    ``proof_sha256`` (hash of all siblings from the leaf's to the root's) and
    ``folded_root``, which equals ``root`` only if the presented digest is the
    recorded one.
    """
    spark = nodes.sparkSession
    starts = runs.drop("members").join(nodes.drop("kids"), "node").withColumn("lot", F.pmod(F.xxhash64("node"), F.lit(1 << 40)))
    targets = nodes.where("kids IS NOT NULL").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1)))
    # Rows climb as often as the tree is high, however many they are.
    limit = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        spark.sql(CLIMB_SQL, starts=starts, nodes=targets).write.parquet(folder)
    finally:
        spark.conf.set(limit, before)
    climbed = runs.select(F.col("node").alias("start"), "members").join(spark.read.parquet(folder), "start")
    leaves = climbed.withColumn("kids", _joined("members.leaf")).select("*", F.posexplode("members").alias("at", "m"))
    siblings = F.expr("concat(left(kids, 32 * at), substr(kids, 32 * at + 33), above)")
    return leaves.select(
        "m.key",
        _text("m.leaf").alias("leaf"),
        _text("subroot").alias("subroot"),
        _text("root").alias("root"),
        F.sha2(_text(siblings).cast("binary"), 256).alias("proof_sha256"),
        _text(F.col("folded")[F.col("at")]).alias("folded_root"),
    )


def verify_rows(
    rows: DataFrame, key: str, group: str, recorded: Sequence[Column], presented: Sequence[Column]
) -> DataFrame:
    """Record all rows in a hash tree and check presented versions of them against its root.

    ``recorded`` and ``presented`` are the values that make up a row's hash.
    Returns one row per given row: ``key``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256``, ``folded_root`` and ``verified``.  Null keys, groups and
    values are values of their own; repeated rows are leaves of their own; an
    empty table gives no rows.
    """
    folder = fresh_folder(rows.sparkSession, "manifest")
    leaves = rows.select(
        F.col(key).cast("long").alias("key"),
        F.col(group).cast("string").alias("group"),
        row_hash(recorded).alias("leaf"),
        F.nullif(row_hash(presented), row_hash(recorded)).alias("presented"),
    )
    nodes, runs = build_tree(leaves, f"{folder}/tree")
    found = climb(nodes, runs, f"{folder}/climbed")
    return found.withColumn("verified", F.col("folded_root") == F.col("root")).withColumnRenamed("key", key)
