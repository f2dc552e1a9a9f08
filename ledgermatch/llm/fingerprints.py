"""Document fingerprints via consistent weighted sampling (Ioffe, 2010) in native Spark expressions.

For each sample and each term of weight S, the method draws r and c from Gamma(2, 1) and beta from
Uniform(0, 1), all as functions of the term's hash, and computes

    t = floor(ln S / r + beta)        a = c / exp(r * (t - beta + 1)).

The sample is the term with the minimum a, together with its t. Two texts match on a sample with a
probability equal to their generalised Jaccard similarity: the sum of the per-term minimum weights
divided by the sum of the per-term maximum weights.

The draws are built from three exponential variables: c = first + second, r = ln(c / first) + down
and beta = down / r. As first / c is uniform and independent of c, these have exactly the joint
distribution above. In this form a = first * exp(-r * t), which has a lower bound that needs no
logarithms, so most terms are pruned with one hash and one multiplication.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    col,
    equal_null,
    exp,
    explode,
    expr,
    floor,
    get,
    inline_outer,
    isnull,
    length,
    lit,
    log,
    log1p,
    lower,
    lpad,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from ledgermatch.llm.frames import text_or_empty

SAMPLES = 64
DIGITS_PER_SAMPLE = 4

# Pruning threshold. A text's minimum a times its total weight is exponentially distributed, and
# exceeds this once in nine million samples: 100 times rarer than a collision of two sample hashes.
_REACH = 16.0


def weighted_fingerprints(
    docs: DataFrame,
    keys: Sequence[str] = ("doc_id",),
    num_samples: int = SAMPLES,
    seed: int = 0,
) -> DataFrame:
    """Return each document's ``keys`` and the ``fingerprint`` of its full ``text``.

    Terms are lowercased, whitespace-separated words, weighted by term frequency. A fingerprint has
    four hex digits per sample; compare two with ``fingerprint_similarity``. Only one row per
    document is shuffled, and none if ``docs`` is already partitioned by a key.

    Null and blank texts all get the same fingerprint. Rows with equal keys, including null keys,
    are merged into one row using each term's maximum count. Other columns are ignored.
    """
    key_aliases = [f"key_{i}" for i in range(len(keys))]
    terms = _compute_term_weights(
        docs.select(*keys, text_or_empty()).toDF(*key_aliases, "text"),
        key_aliases,
        seed,
    )
    min_exprs = [
        expr(f"min(if(sample = {i}, a, null)) AS a_{i}") for i in range(num_samples)
    ]
    # The value a identifies its term and t, since it depends on nothing else.
    hex_digits = transform(
        array(*(f"a_{i}" for i in range(num_samples))),
        lambda a: F.right(lpad(F.hex(xxhash64(a)), 16, "0"), lit(DIGITS_PER_SAMPLE)),
    )
    sampled = (
        _compute_sample_values(terms, num_samples).groupBy(*key_aliases).agg(*min_exprs)
    )
    return sampled.select(*key_aliases, lower(array_join(hex_digits, ""))).toDF(
        *keys, "fingerprint"
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching samples in two fingerprints, or null if either is null."""

    def split_samples(fingerprint: Column) -> Column:
        return regexp_extract_all(fingerprint, lit("." * DIGITS_PER_SAMPLE), 0)

    matches = F.filter(
        zip_with(split_samples(left), split_samples(right), equal_null),
        lambda is_match: is_match,
    )
    return array_size(matches) * DIGITS_PER_SAMPLE / length(left)


def _compute_term_weights(texts: DataFrame, keys: list[str], seed: int) -> DataFrame:
    """Return each text's distinct ``term`` and ``weight`` pairs, counted by sorting within the row.

    A text without words yields one row with a null term.
    """
    words = regexp_extract_all(lower("text"), lit(r"\S+"), 0)
    sorted_hashes = sort_array(transform(words, lambda word: xxhash64(lit(seed), word)))
    hashes, ends = col("hashes"), col("ends")
    run_ends = F.filter(
        sequence(lit(0), size(hashes)),
        lambda i: ~get(hashes, i - 1).eqNullSafe(get(hashes, i)) & (i > 0),
    )
    term_counts = transform(
        ends,
        lambda end, i: struct(
            get(hashes, end - 1).alias("term"),
            (end - zeroifnull(get(ends, i - 1))).alias("weight"),
        ),
    )
    return (
        texts.select(*keys, sorted_hashes.alias("hashes"))
        .select(*keys, hashes, run_ends.alias("ends"), size(hashes).alias("total"))
        .select(*keys, "total", inline_outer(term_counts))
        .withColumn("reach", try_divide(_REACH * col("weight"), "total"))
    )


def _compute_sample_values(terms: DataFrame, num_samples: int) -> DataFrame:
    """Compute ``a`` per term and ``sample``, pruning terms very unlikely to be the minimum."""

    def to_uniform(bits: Column) -> Column:
        return (bits.bitwiseAND(0xFFFFFFFF) + 0.5) * 2.0**-32

    bits = xxhash64("term", "sample")
    u_first = to_uniform(shiftright(bits, 32))
    u_down = to_uniform(bits)
    second = -log(to_uniform(xxhash64(bits)))
    weight, first, down, c, r, t = map(col, ("weight", "first", "down", "c", "r", "t"))
    # In general a * weight >= first * exp(-down) >= u_first * u_down. At weight 1, t is always 0,
    # so a = first >= u_first and the other draws are skipped.
    lower_bound = when(weight > 1, u_first * u_down).otherwise(u_first)
    return (
        terms.withColumn("sample", explode(sequence(lit(0), lit(num_samples - 1))))
        .filter((lower_bound < col("reach")) | isnull("term"))
        .withColumn("first", -log1p(-u_first))
        .withColumn("down", when(weight > 1, -log(u_down)))
        .withColumn("c", when(weight > 1, first + second))
        .withColumn("r", down + log(c / first))
        .withColumn("t", floor(log(weight) / r + down / r))
        .withColumn("a", when(t > 0, first * exp(-r * t)).otherwise(first))
    )
