"""Mix sources to target weights by Pareto order sampling, in built-in functions only.

A source that is to give 1.4 times its size gives one certain copy of every document, and a sample
for the remaining 0.4. The sample follows Rosén, "On sampling with probability proportional to size"
(1997): rank by random odds divided by inclusion odds, and take a fixed number of the lowest.

Targets are in words and samples are in documents, so each source is sampled in strata of similar
size. Then fixing the number of documents all but fixes the number of words.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    arrays_zip,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log2,
    row_number,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
)

from roadlake.functions.columns import clamp, finite_or_null, map_lookup, salt
from roadlake.llm.documents import text_hash, uniform, word_count
from roadlake.operators.frames import flatten, broadcast_or_salted_lookup
from roadlake.sources.scratch import materialize

_STRATUM_KEY = ["group", "size_class"]
_CLASSES_PER_DOUBLING = 8


def named_weights(weights: Mapping[str, float]) -> Column:
    """Weights by the name of the source. A source that is not named weighs 0."""
    return map_lookup(
        {name: float(weight) for name, weight in weights.items()}, "source"
    )


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Weights that are dealt out in turn to the sources in the order of their code points, null last."""
    place = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit([float(weight) for weight in weights]), place % len(weights))


@dataclass(frozen=True)
class Mix:
    """A drawn mix. Build one with `draw_mix`."""

    docs: DataFrame
    unit: Column
    units: DataFrame
    strata: DataFrame

    def allocation(self) -> DataFrame:
        """Per document: `doc_id`, `source`, `size`, `source_size`, `target`, `copies` and the words `taken`."""
        return self._with_copies(self.units).selectExpr(
            "doc_id",
            "group.source",
            "size",
            "source_size",
            "target",
            "copies",
            "copies * size AS taken",
        )

    def documents(self) -> DataFrame:
        """The documents with all their columns, each as often as the mix takes it."""
        rows = self._with_copies(
            flatten(self.docs, self.unit, [struct("*").alias("row")])
        )
        return rows.select("row", explode(array_repeat(lit(0), col("copies")))).select(
            "row.*"
        )

    def _with_copies(self, units: DataFrame) -> DataFrame:
        drawn = (col("picks") == col("members")) | (_rank() <= col("last_rank"))
        copies = when(
            col("size") > 0, col("whole") + coalesce(drawn.cast("int"), lit(0))
        ).otherwise(0)
        return broadcast_or_salted_lookup(
            units, self.strata, _STRATUM_KEY, salt("chance")
        ).withColumn("copies", copies)


def draw_mix(
    docs: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_copies: int = 2,
    size: Column | None = None,
    priority: Column | None = None,
    seed: int = 0,
) -> Mix:
    """Decide how often each document is taken, so that each `source` comes near its target.

    The sources share `volume` times the size of all documents by `weight`, an expression over one row
    per source with `source` and `source_size`. No target exceeds `max_copies` times its source's
    size; the excess is shared again by weight. No document is taken more than `max_copies` times.

    The draw depends only on ids, texts and `seed`. Null is a source of its own, and a null id is an id
    like any other. A document of size 0, such as a null or empty text, is never taken. Rows that agree
    in id and text tie and are taken together. An empty table gives no rows.

    Args:
        size: A document's size, by default its number of words. Null or less than 0 counts as 0.
        priority: Within a stratum, the probability of being drawn is in proportion to this, by default
            the size. It is held between 1e-6 and 1e9, and null counts as the lowest.
    """
    unit = struct(
        "doc_id",
        struct("source").alias("group"),
        (word_count() if size is None else greatest(size.cast("long"), lit(0))).alias(
            "size"
        ),
        (
            lit(None).cast("double")
            if priority is None
            else clamp(finite_or_null(priority), 1e-6, 1e9)
        ).alias("priority"),
        uniform(lit(seed), "doc_id", text_hash()).alias("chance"),
    )
    # The lambda binds the struct once, so that the words are not counted a second time for the class.
    unit = transform(
        array(unit),
        lambda fields: fields.withField("size_class", _size_class(fields["size"])),
    )[0]
    units = materialize(flatten(docs, unit))
    strata = materialize(_sample_sizes(units, weight, volume, max_copies))
    return Mix(
        docs,
        unit,
        units,
        materialize(
            strata.join(_find_cutoff_ranks(units, strata), _STRATUM_KEY, "left")
        ),
    )


def _size_class(size: Column) -> Column:
    return floor(log2(size + 1) * _CLASSES_PER_DOUBLING).cast("int")


def _decimal_size() -> Column:
    """Decimals add up to the same total in any order, which doubles do not."""
    return coalesce("priority", "size").cast("decimal(17, 6)")


def _sample_sizes(
    units: DataFrame, weight: Column, volume: float, max_copies: int
) -> DataFrame:
    """One row per stratum, with the `whole` copies of all its `members` and the number of further `picks`."""
    classes = units.groupBy(_STRATUM_KEY).agg(
        count("*").alias("members"),
        F.sum("size").alias("words"),
        F.sum(_decimal_size()).cast("double").alias("measure"),
        F.sum(_decimal_size() * col("size")).cast("double").alias("measured_words"),
    )
    listed = sort_array(collect_list(struct(*classes.columns[1:])), asc=False)
    sources = classes.groupBy("group").agg(
        F.sum("words").alias("source_size"), listed.alias("classes")
    )
    sources = _with_targets(
        sources.withColumn("source", col("group.source")), weight, volume, max_copies
    )
    rate = coalesce(try_divide("target", "source_size"), lit(0.0))
    sources = sources.withColumn("whole", floor(rate).cast("int")).withColumn(
        "share", rate - col("whole")
    )

    def allot(so_far: Column, stratum: Column) -> Column:
        """From long documents to short ones, each stratum makes up for the rounding of those before."""
        owed = so_far["owed"] + col("share") * stratum["words"]
        pick_size = coalesce(
            try_divide(stratum["measured_words"], stratum["measure"]), lit(0.0)
        )
        picks = least(
            greatest(F.round(try_divide(owed, pick_size)), lit(0)), stratum["members"]
        )
        all_picks = array_append(so_far["picks"], picks.cast("long"))
        return struct(
            (owed - picks * pick_size).alias("owed"), all_picks.alias("picks")
        )

    nothing = struct(lit(0.0), array()).cast("struct<owed: double, picks: array<long>>")
    allotted = sources.withColumn(
        "picks", aggregate("classes", nothing, allot)["picks"]
    )
    strata = allotted.select(
        "group",
        "source_size",
        "target",
        "whole",
        inline(arrays_zip("classes", "picks")),
    )
    return strata.select(
        "*", "classes.size_class", "classes.members", "classes.measure"
    ).drop("classes")


def _with_targets(
    sources: DataFrame, weight: Column, volume: float, max_copies: int
) -> DataFrame:
    """Sources fill up in the order of limit over weight. Words per weight are highest once all full ones are out."""
    limit = col("source_size") * max_copies
    weighed = sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    filling = Window.orderBy(asc_nulls_last(try_divide(limit, "weight")), "group")
    fuller = filling.rowsBetween(Window.unboundedPreceding, -1)
    everyone = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    words_left = F.sum("source_size").over(everyone) * float(volume) - coalesce(
        F.sum(limit).over(fuller), lit(0)
    )
    weight_left = F.sum("weight").over(everyone) - coalesce(
        F.sum("weight").over(fuller), lit(0)
    )
    levels = weighed.withColumn(
        "level", coalesce(try_divide(words_left, weight_left), lit(0.0))
    )
    return levels.withColumn(
        "target", least(limit, col("weight") * F.max("level").over(everyone))
    )


def _rank() -> Column:
    """Random odds over inclusion odds, mapped in order to lie about evenly from 0 to 1.

    It is null in a stratum of which none or all are picked, and 0 for a document that is certain.
    """
    picks = col("picks")
    members = col("members")
    chance = col("chance")
    inclusion = least(picks * _decimal_size().cast("double") / col("measure"), lit(1.0))
    pareto = chance / (1 - chance) * (1 - inclusion) / inclusion
    return when(
        (picks > 0) & (picks < members),
        1 - 1 / (1 + pareto * picks / (members - picks)),
    )


def _find_cutoff_ranks(units: DataFrame, strata: DataFrame) -> DataFrame:
    """The rank of each stratum's last pick, found without sorting the stratum.

    Ranks are counted in as many bins as a bin has rows, and only the bin with the last pick is sorted.
    """
    ranked = (
        broadcast_or_salted_lookup(units, strata, _STRATUM_KEY, salt("chance"))
        .withColumn("rank", _rank())
        .dropna(subset="rank")
    )
    binned = ranked.select(
        *_STRATUM_KEY,
        "picks",
        "rank",
        floor(col("rank") * sqrt("members")).alias("bin"),
    )
    last_bins = _find_cumulative_cutoff(binned, "bin")
    last_ranks = _find_cumulative_cutoff(
        binned.drop("picks").join(last_bins, [*_STRATUM_KEY, "bin"]), "rank"
    )
    return last_ranks.select(*_STRATUM_KEY, col("rank").alias("last_rank"))


def _find_cumulative_cutoff(rows: DataFrame, order: str) -> DataFrame:
    """Per stratum, the value of `order` at which the rows number `picks`, and the picks left for that value."""
    before = (
        Window.partitionBy(*_STRATUM_KEY)
        .orderBy(order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counted = rows.groupBy(*_STRATUM_KEY, "picks", order).count()
    left = counted.withColumn(
        "picks", col("picks") - coalesce(F.sum("count").over(before), lit(0))
    )
    return left.filter(col("picks").between(1, col("count"))).drop("count")
