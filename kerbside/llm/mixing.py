"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source's target is first filled with complete epochs. For the remainder, every document gets an exponential
sampling key divided by its quality weight, and documents are selected in key order until their cumulative size reaches
the remaining budget. Everything runs as SQL expressions. Keys are hash-based, so reruns and task retries are
deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.phases import checkpoint_to_table
from kerbside.llm.text import null_to_empty, word_count

MIN_QUALITY = 1e-3


@dataclass(frozen=True)
class Mixture:
    """Settings for how much to sample from each source.

    ``weights`` maps sources to weights; the key ``None`` is the null source, and unlisted sources have weight 0. A
    sequence is instead assigned round-robin to the sources in code point order, null last. The total budget is
    ``share`` times the corpus word count. Each source is capped at ``max_epochs`` times its own word count, and the
    excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (1, 2, 3)
    share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        values = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not values or min(*values, self.share, self.max_epochs) < 0:
            raise ValueError(
                "A mixture needs weights, and none of its numbers may be negative"
            )


def prose_quality(text: Column | str = "text") -> Column:
    """Return a cheap quality weight that is near 1 for plain prose and drops fast with capitals, digits and symbols."""
    non_prose_count = F.regexp_count(
        null_to_empty(text), F.lit(r"[\x21-\x60\x7B-\x7E]")
    )
    return F.pow(1 - F.try_divide(non_prose_count, F.length(text)), 4)


def _source_weight(weights: Mapping[str | None, float] | Sequence[float]) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(0.0))
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    return F.get(
        F.lit([float(weight) for weight in weights]), source_index % len(weights)
    )


def compute_source_targets(sources: DataFrame, mixture: Mixture) -> DataFrame:
    """Add each source's ``target`` word count to a DataFrame of ``source`` and ``source_size``.

    Uses water-filling: each source gets its weight times a common level, up to its cap. With sources in saturation
    order, assuming that any prefix is capped gives a lower bound on the level, and the correct prefix gives it exactly.
    The level is therefore the maximum over all prefixes, and no iteration is needed.
    """
    weight = F.col("weight")
    cap = F.col("source_size") * mixture.max_epochs
    saturation_window = Window.orderBy(
        F.try_divide(cap, weight).asc_nulls_last(), "source"
    )
    full_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    running_window = saturation_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    remaining_words = F.sum("source_size").over(full_window) * mixture.share - (
        F.sum(cap).over(running_window) - cap
    )
    remaining_weight = (
        F.sum(weight).over(full_window) - F.sum(weight).over(running_window) + weight
    )
    return (
        sources.withColumn("weight", _source_weight(mixture.weights))
        .withColumn(
            "level",
            F.when(weight > 0, remaining_words / remaining_weight).otherwise(0.0),
        )
        .withColumn(
            "target",
            F.least(cap.cast("double"), weight * F.max("level").over(full_window)),
        )
        .drop("weight", "level")
    )


def _with_sampling_keys(
    docs: DataFrame, payload: Column, quality: Column | None, seed: int
) -> DataFrame:
    """Compute each row's ``size``, sampling ``key`` and ``band`` (the range bucket containing that key).

    The log of an exponential key has a density of at most 1/e. With as many bands per unit as there are shuffle
    partitions, each band holds less than one partition's share of rows, even if all rows come from one source.
    """
    bands_per_unit = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / float(1 << 52)
    quality = prose_quality() if quality is None else quality
    weight = F.least(
        F.greatest(F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(MIN_QUALITY)),
        F.lit(1e100),
    )
    return docs.select(
        payload.alias("carried"),
        "source",
        # A non-null join key allows a plain equi-join, whose output partitioning the window can reuse.
        F.coalesce(F.concat(F.lit(":"), "source"), F.lit("")).alias("source_key"),
        word_count("text").alias("size"),
        (-F.log(uniform) / weight).alias("key"),
    ).withColumn("band", F.coalesce(F.floor(F.log("key") * bands_per_unit), F.lit(0)))


def _allocate_copies(keyed_docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Add the ``copies`` column, using a running sum of sizes within each band, offset by the preceding bands."""
    bands = checkpoint_to_table(
        keyed_docs.groupBy("source", "source_key", "band").agg(
            F.sum("size").alias("band_size")
        )
    )
    sources = bands.groupBy("source", "source_key").agg(
        F.sum("band_size").alias("source_size")
    )
    band_start = F.sum("band_size").over(
        Window.partitionBy("source_key").orderBy("band")
    ) - F.col("band_size")
    budgets = bands.select("source_key", "band", band_start.alias("band_start")).join(
        compute_source_targets(sources, mixture).drop("source"), "source_key"
    )

    size = F.col("size")
    band_window = (
        Window.partitionBy("source_key", "band")
        .orderBy("key", "size")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    midpoint = F.col("band_start") + F.sum(size).over(band_window) - size / 2
    epochs = F.floor(F.try_divide("target", "source_size"))
    is_sampled = midpoint <= F.col("target") - epochs * F.col("source_size")
    copies = F.when(size > 0, epochs + is_sampled.cast("long")).otherwise(0)
    return keyed_docs.join(budgets, ["source_key", "band"]).withColumn(
        "copies", copies.cast("int")
    )


def plan_mix(
    docs: DataFrame, mixture: Mixture = Mixture(), quality: Column | None = None
) -> DataFrame:
    """Return one row per row of ``docs``, with its number of ``copies`` in the mix and their total words (``taken``).

    The other columns are ``doc_id``, ``source``, ``size`` in words, ``source_size`` and the source's ``target``. Each
    source's sampled word count is within half a document of its target. ``quality`` defaults to ``prose_quality``;
    values that are null, NaN or below ``MIN_QUALITY`` are treated as ``MIN_QUALITY``. Null counts as its own source,
    duplicate rows are separate documents, ids may be null, and texts without words are never sampled.
    """
    keyed_docs = checkpoint_to_table(
        _with_sampling_keys(docs, F.col("doc_id"), quality, mixture.seed)
    )
    return _allocate_copies(keyed_docs, mixture).selectExpr(
        "carried AS doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def mix_corpus(
    docs: DataFrame, mixture: Mixture = Mixture(), quality: Column | None = None
) -> DataFrame:
    """Return the mixed corpus, with each row of ``docs`` repeated unchanged as many times as ``plan_mix`` specifies."""
    allocated = _allocate_copies(
        _with_sampling_keys(docs, F.struct("*"), quality, mixture.seed), mixture
    )
    return allocated.select(
        "carried", F.explode(F.array_repeat(F.lit(0), "copies"))
    ).select("carried.*")
