"""Near duplicates: rows equal on all columns but one, and near-identical names.

Both are found by joins on keys that only true candidates share, never by
comparing all pairs of a group:

* two distinct rows that agree on all columns but one share the key "all
  columns but that one", so each row is joined once per column on that key;
* two names one edit apart share a deletion variant (the name with one
  character removed, or the name itself), so names are joined on their
  deletion variants and the candidates are confirmed with Levenshtein distance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.functions.text import CI_AI, CI_AI_FOLDED, is_binary, key_columns, string_columns, text_key
from tablewash.sources.workspace import materialize


def _q(c: str) -> str:
    return f"`{c}`"


def near_duplicate_pairs(distinct_rows: DataFrame, collation: str | None = CI_AI) -> DataFrame:
    """Pairs of rows equal on all columns but one (compared under the collation).

    ``distinct_rows`` must hold no two rows equal on all columns.  For each
    unordered pair the row with the smaller values (code point, column by
    column, NULL first) is shown with ``differing_column`` and ``other_value``,
    the other row's value in that column as text.

    With binary-comparable keys (byte-for-byte or folded text), each row is
    numbered once and the candidate join moves only (column, hash of the other
    columns' keys, row number).  Each pair then fetches its two rows once, and
    is checked by their keys, which are computed again rather than moved.  Under
    an ICU collation, whose keys Spark does not hash by collation, the masked keys
    are joined directly.
    """
    cols = list(distinct_rows.columns)
    keys = key_columns(distinct_rows, cols, collation)
    width = len(cols)
    if collation is not None and not is_binary(collation) and collation != CI_AI_FOLDED:
        return _near_pairs_by_keys(distinct_rows, cols, keys)
    strings = string_columns(distinct_rows)
    base = materialize(distinct_rows.select(
        F.monotonically_increasing_id().alias("_id"), F.struct(*[F.col(_q(c)) for c in cols]).alias("_row")), "numbered_rows")

    def row_keys(side: str) -> list[Column]:
        return [text_key(F.col(f"{side}.{_q(c)}"), collation) if c in strings else F.col(f"{side}.{_q(c)}") for c in cols]

    def masked_hash(i: int) -> Column:
        parts = []
        for j in range(width):
            if j != i:
                parts += [F.col(f"_k{j}"), F.col(f"_k{j}").isNull()]
        return F.xxhash64(*parts)

    slots = base.select("_id", *[k.alias(f"_k{j}") for j, k in enumerate(row_keys("_row"))]).select("_id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("i"), masked_hash(i).alias("h")) for i in range(width)])).alias("_m"))
    slots = slots.select("_id", F.col("_m.i").alias("_i"), F.col("_m.h").alias("_h"))
    a, b = slots.alias("a"), slots.alias("b")
    cand = a.join(b, (F.col("a._i") == F.col("b._i")) & (F.col("a._h") == F.col("b._h"))
                  & (F.col("a._id") < F.col("b._id"))) \
        .select(F.col("a._i").alias("_i"), F.col("a._id").alias("_lid"), F.col("b._id").alias("_rid"))
    left = base.select(F.col("_id").alias("_lid"), F.col("_row").alias("_lrow"))
    right = base.select(F.col("_id").alias("_rid"), F.col("_row").alias("_rrow"))
    pairs = cand.join(left, "_lid").join(right, "_rid")
    verified = F.lit(True)
    for j, (mine, theirs) in enumerate(zip(row_keys("_lrow"), row_keys("_rrow"))):
        verified = verified & (mine.eqNullSafe(theirs) | (F.col("_i") == j))
    pairs = pairs.filter(verified).select("_i", F.least("_lrow", "_rrow").alias("l_row"), F.greatest("_lrow", "_rrow").alias("r_row"))
    names = F.array(*[F.lit(c) for c in cols])
    other = F.array(*[F.col(f"r_row.{_q(c)}").cast("string") for c in cols])
    return pairs.select(*[F.col(f"l_row.{_q(c)}").alias(c) for c in cols],
                        F.element_at(names, F.col("_i") + 1).alias("differing_column"),
                        F.element_at(other, F.col("_i") + 1).alias("other_value"))


def _near_pairs_by_keys(distinct_rows: DataFrame, cols: list[str], keys: list[Column]) -> DataFrame:
    masked = distinct_rows.select(
        F.struct(*[F.col(_q(c)) for c in cols]).alias("_row"),
        F.explode(F.array(*[F.struct(
            F.lit(i).alias("i"),
            F.struct(*[(F.lit(None) if j == i else k).alias(f"k{j}") for j, k in enumerate(keys)]).alias("k"))
            for i in range(len(cols))])).alias("_m"))
    masked = masked.select("_row", F.col("_m.i").alias("_i"), *[F.col(f"_m.k.k{j}").alias(f"_k{j}")
                                                               for j in range(len(cols))])
    left, right = masked.alias("l"), masked.alias("r")
    cond = F.col("l._i") == F.col("r._i")
    for j in range(len(cols)):
        cond = cond & F.col(f"l._k{j}").eqNullSafe(F.col(f"r._k{j}"))
    pairs = left.join(right, cond & (F.col("l._row") < F.col("r._row")), "inner")
    names = F.array(*[F.lit(c) for c in cols])
    other = F.array(*[F.col(f"r._row.{_q(c)}").cast("string") for c in cols])
    return pairs.select(*[F.col(f"l._row.{_q(c)}").alias(c) for c in cols],
                        F.element_at(names, F.col("l._i") + 1).alias("differing_column"),
                        F.element_at(other, F.col("l._i") + 1).alias("other_value"))


def spread(table: DataFrame) -> DataFrame:
    """Has joins with this table shuffle it.

    Spark judges an exploded table by its size before the explosion, and a
    written one by its compressed files.  It would send one that seems small
    whole through the driver to every task, where it takes many times that size.
    """
    return table.hint("merge")


def deletion_variants(name: Column) -> Column:
    """The name itself and every string made by deleting one of its characters."""
    n = F.length(name)
    idx = F.sequence(F.lit(1), F.greatest(n, F.lit(1)))
    return F.array_union(F.array(name), F.transform(
        idx, lambda p: F.concat(F.substr(name, F.lit(1), p - 1), F.substr(name, p + 1, n))))


def one_edit_links(keys: DataFrame, key: str = "name_key", min_length: int = 8) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of keys at Levenshtein distance exactly 1.

    Only keys of at least ``min_length`` characters take part.
    """
    k = keys.select(F.col(key).alias("_nk")).filter(F.length("_nk") >= min_length).distinct()
    variants = k.select("_nk", F.explode(deletion_variants(F.col("_nk"))).alias("_v")).distinct()
    a, b = variants.alias("a"), variants.alias("b")
    cand = a.join(spread(b), (F.col("a._v") == F.col("b._v")) & (F.col("a._nk") < F.col("b._nk")))
    cand = cand.select(F.col("a._nk").alias("a"), F.col("b._nk").alias("b")).distinct()
    # The join checks this for each name with itself too, which takes long for a long name.
    return cand.filter(F.when(F.col("a") < F.col("b"), F.levenshtein("a", "b", 1)) == 1)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each linked vertex of an undirected graph with the smallest vertex of its component.

    ``edges`` has columns ``a`` and ``b``; links of a vertex to itself are left
    out.  Each round ties every vertex's larger neighbours to its smallest
    neighbour, then its smaller ones, until the components are stars.  That
    takes about log(n) rounds even for a chain of n vertices.  Every round is
    written once so the lineage stays short.  Returns ``vertex`` and
    ``component``.
    """
    links = materialize(_downward(edges), "links")
    before = None
    while True:
        mark = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if mark == before:
            break
        before = mark
        links = materialize(_tie_smaller(_tie_larger(links)), "links")
    roots = links.select(F.col("b").alias("vertex"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("vertex"), F.col("b").alias("component")).unionByName(roots)


def _downward(edges: DataFrame) -> DataFrame:
    """Distinct links, each from its larger to its smaller vertex."""
    return edges.filter(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _tie_larger(links: DataFrame) -> DataFrame:
    """Links every larger neighbour of a vertex to the smallest among the vertex and its neighbours."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.min("b").alias("_low"))
    return _downward(both.join(lowest, "a").filter(F.col("b") > F.col("a"))
                     .select(F.col("b").alias("a"), F.least("a", "_low").alias("b")))


def _tie_smaller(links: DataFrame) -> DataFrame:
    """Links every vertex and its smaller neighbours to the smallest of these."""
    lowest = links.groupBy("a").agg(F.min("b").alias("_low"))
    return _downward(links.join(lowest, "a").select(F.col("b").alias("a"), F.col("_low").alias("b"))
                     .unionByName(lowest.select("a", F.col("_low").alias("b"))))
