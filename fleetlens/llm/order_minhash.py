"""Order MinHash fingerprints: text sketches that follow edit distance, not just shared words.

The k-mers of a text are numbered by occurrence, so repeats count. Their hashes fall into 64
bins; in each bin the two smallest are taken in the order in which they stand in the text and
hashed together. A moved passage changes the pairs that a set of k-mers wouldn't notice.

A k-mer is three pieces of text in a row. Pieces follow from the letters alone: about a syllable of
ASCII text, or a single character of other scripts. So one rule holds for words, for long texts without
spaces and for scripts that have none. All of it is built-in SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PLACE_BITS = 28  # enough for the characters of the longest texts
#: Up to three ASCII characters that are no vowels or digits with up to two that are, or one other character.
PIECE = r"(?s)[\x00-/:-@B-DF-HJ-NP-TV-`b-df-hj-np-tv-\x7F]{1,3}[0-9AEIOUaeiou]{0,2}|[0-9AEIOUaeiou]{1,2}|."
_PLACE = (1 << PLACE_BITS) - 1
BIN_SHIFT = 58
GROUP = 64  # bounds that are searched together


def _sketch(df: DataFrame, units: Column, k: int, name: str) -> DataFrame:
    """Add the sketch of an array of strings: for each filled bin, bin and pair hash in one number.

    A number holds a k-mer's hash and, in its low bits, its place; sorting brings equal k-mers
    together. The first occurrence keeps its hash, later ones hash it with their number.
    """
    rest = ", ".join(f"get(u_, i + {j})" for j in range(1, k))
    return (df.withColumn("u_", units)
            .withColumn("s_", F.expr(f"sort_array(transform(u_, (x, i) -> (xxhash64(x, {rest}) & ~{_PLACE}L) | i))"))
            .withColumn("first_", F.expr(
                "filter(sequence(0, greatest(size(s_) - 1, 0)), "
                f"j -> j = 0 or shiftright(get(s_, j), {PLACE_BITS}) <> shiftright(get(s_, j - 1), {PLACE_BITS}))"))
            .withColumn("number_", F.expr(
                "case when size(first_) < size(s_) then "
                "flatten(transform(first_, (a, i) -> sequence(1, coalesce(get(first_, i + 1), size(s_)) - a))) end"))
            .withColumn("s_", F.expr(
                "case when number_ is null then s_ else sort_array(transform(s_, (x, j) -> if(get(number_, j) = 1, x, "
                f"(xxhash64(shiftright(x, {PLACE_BITS}), get(number_, j)) & ~{_PLACE}L) | (x & {_PLACE})))) end"))
            .withColumn("s_", F.expr(
                f"filter(s_, (x, j) -> j < 2 or shiftright(get(s_, j - 2), {BIN_SHIFT}) <> shiftright(x, {BIN_SHIFT}))"))
            .withColumn(name, F.expr(f"""
                filter(transform(s_, (x, j) -> case
                    when j > 0 and shiftright(get(s_, j - 1), {BIN_SHIFT}) = shiftright(x, {BIN_SHIFT}) then null
                    else (shiftright(x, {BIN_SHIFT}) + 32) * 4294967296L + (4294967295L & case
                        when coalesce(shiftright(get(s_, j + 1), {BIN_SHIFT}) <> shiftright(x, {BIN_SHIFT}), true)
                            then xxhash64(shiftright(x, {PLACE_BITS}))
                        when (get(s_, j + 1) & {_PLACE}) > (x & {_PLACE})
                            then xxhash64(shiftright(x, {PLACE_BITS}), shiftright(get(s_, j + 1), {PLACE_BITS}))
                        else xxhash64(shiftright(get(s_, j + 1), {PLACE_BITS}), shiftright(x, {PLACE_BITS})) end) end),
                    x -> x is not null)"""))
            .drop("u_", "s_", "first_", "number_"))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the sketch of the column ``text`` (not null)."""
    return _sketch(df, F.regexp_extract_all(text, F.lit(PIECE), F.lit(0)), 3, name)


def fingerprint_text(name: str) -> Column:
    """A fingerprint as hexadecimal numbers of ten digits."""
    return F.expr(f"concat_ws(' ', transform({name}, x -> lpad(lower(hex(x)), 10, '0')))")


def likeness(a: str, b: str) -> Column:
    """About the share of k-mers that two texts have in common and in the same order, 0 to 1; empty ones are alike.

    A pair agrees only if both of its k-mers do, so the share is the square root of that of agreeing pairs
    among the bins filled in either fingerprint.
    """
    bins = "transform({}, x -> shiftright(x, 32))"
    return F.expr(f"case when size({a}) + size({b}) = 0 then 1D when size({a}) = 0 or size({b}) = 0 then 0D else "
                  f"sqrt(size(array_intersect({a}, {b})) / size(array_union({bins.format(a)}, {bins.format(b)}))) end")


def with_next_row(df: DataFrame, key: str, tie: str, columns: list[str], buckets: int) -> DataFrame:
    """Add next_<column>: values of the row that follows in order of ``key`` and ``tie``.

    After the last row comes the first. Rows are dealt to ranges of the key whose bounds are
    keys of the table, about ``buckets`` of them. The rows at a range's lower bound also go to
    the range before, so every row meets its successor and no task sees all rows.
    """
    ranks = [i / buckets for i in range(buckets)]
    bounds = sorted(set(df.agg(F.percentile_approx(key, ranks, 20 * buckets).alias("b")).first()["b"] or [0]))
    bounds[0] = df.agg(F.min(key)).first()[0] if bounds != [0] else 0
    groups = [bounds[i:i + GROUP] for i in range(0, len(bounds), GROUP)]
    longs = lambda xs: f"array({', '.join(f'{x}L' if x > -2**63 else 'cast(-9223372036854775808 as bigint)' for x in xs)})"
    dealt = (df.withColumn("group_", F.expr(f"size(filter({longs([g[0] for g in groups])}, b -> b <= {key}))"))
             .withColumn("group_bounds_", F.expr(f"get(array({', '.join(map(longs, groups))}), group_ - 1)"))
             .withColumn("bucket_", F.expr(f"(group_ - 1) * {GROUP} + size(filter(group_bounds_, b -> b <= {key})) - 1"))
             .withColumn("before_", F.expr(f"case when array_contains(group_bounds_, {key}) "
                                           f"then pmod(bucket_ - 1, {len(bounds)}) end"))
             .drop("group_", "group_bounds_")
             .withColumn("spot_", F.explode(F.expr(
                 "filter(array(struct(bucket_ as bucket, 0 as extra), struct(before_ as bucket, 1 as extra)), "
                 "x -> x.bucket is not null)")))
             .withColumns({"bucket_": F.col("spot_.bucket"), "extra_": F.col("spot_.extra")}).drop("spot_", "before_"))
    order = Window.partitionBy("bucket_").orderBy("extra_", key, tie)
    return (dealt.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
            .where("extra_ = 0").drop("bucket_", "extra_"))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited version, and their likeness.

    The edited text has its last quarter replaced by as many first characters of the next
    document in order of doc_id. Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next. A null text is empty. A null doc_id comes
    first; rows with the same doc_id follow each other by a hash of their texts.
    """
    buckets = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumns({"key": F.expr("coalesce(cast(doc_id as long), cast(-9223372036854775808 as bigint))"),
                             "tie": F.xxhash64("text")})
    rows = with_next_row(with_fingerprint(rows, "text", "own"), "key", "tie",
                         ["text", "own"], buckets)
    rows = (rows.withColumn("n_chars", F.length("text").cast("long"))
            .withColumn("edited_text", F.expr("concat(substring(text, 1, cast(n_chars - n_chars div 4 as int)), "
                                         "substring(next_text, 1, cast(n_chars div 4 as int)))"))
            .drop("text", "next_text"))
    rows = with_fingerprint(rows, "edited_text", "edited")
    return rows.select("doc_id", "n_chars", F.sha2(F.col("edited_text").cast("binary"), 256).alias("edited_sha256"),
                       fingerprint_text("own").alias("fingerprint"), fingerprint_text("edited").alias("edited_fingerprint"),
                       likeness("own", "edited").alias("near_edited"), likeness("own", "next_own").alias("near_next"))
