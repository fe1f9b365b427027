"""Weighted source mixing by deterministic sampling, without sorting the documents.

Each document gets a hash-based sampling key (the ``lot`` column). A source sampled at 1.4 times
its size contributes every document once, plus a second copy of those with keys below a threshold
that covers the remaining 0.4. The threshold comes from a histogram of word counts by source and key
prefix, refining only the bucket that straddles the budget. Keys are independent of the budget, so
a smaller mix is a subset of a larger one. Implemented entirely with DataFrame operations.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    expr,
    inline,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from leaselight.functions.columns import explode_range, preceding_frame, map_lookup
from leaselight.llm.documents import pack_and_join_lookup, unpack_rows
from leaselight.operators.skew import Lookup, with_running_sums
from leaselight.sinks.workspace import checkpoint_dataframe, stage_as_parquet

# Takes one row per ``source`` with its ``source_size``, and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]

SAMPLING_KEY_BITS = 60
BUCKET_BITS = 12

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def weights_by_name(weights: Mapping[str, float], default: float = 0.0) -> Weighting:
    """Assign weights by source name, using ``default`` for unlisted and null sources."""
    return lambda sources: sources.withColumn(
        "weight", coalesce(map_lookup("source", weights), lit(default)).cast("double")
    )


def round_robin_weights(*weights: float) -> Weighting:
    """Assign weights round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        single_group_df = sources.withColumn("group", lit(0))
        ranked_df = with_running_sums(
            single_group_df, "group", ["source_key"], {"rank": lit(1)}
        )
        index = ((col("rank") - 1) % len(weights)).cast("int")
        return ranked_df.withColumn(
            "weight", lit([float(weight) for weight in weights])[index]
        )

    return assign_weights


def _compute_words_per_weight(
    sources: DataFrame, budget: float, max_repeats: float
) -> float:
    """Compute words per unit of weight, redistributing excess from capped sources to the rest."""
    weight = col("weight")
    capacity = col("source_size") * max_repeats
    words_per_weight, n_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > capacity
        totals = sources.agg(
            count_if(is_capped).alias("n_full"),
            (F.sum("source_size") * budget).alias("wanted"),
            F.sum(when(is_capped, capacity).otherwise(0.0)).alias("given"),
            F.sum(when(~is_capped, weight)).alias("open_weight"),
        ).first()
        if totals.n_full == n_capped or not totals.open_weight:
            return words_per_weight
        words_per_weight = max(
            words_per_weight, (totals.wanted - totals.given) / totals.open_weight
        )
        n_capped = totals.n_full


def _refine_boundaries(
    sampling_keys: DataFrame, boundaries: Lookup, shift: int
) -> DataFrame:
    """Split each boundary bucket by the next key bits and keep the sub-bucket with the cutoff.

    Each boundary row gives the remaining word count (``wanted``) to sample from one ``bucket``.
    """
    bucketed_df = sampling_keys.withColumn(
        "bucket", shiftright("lot", shift + BUCKET_BITS)
    )
    histogram = (
        boundaries.joined_to(bucketed_df, spread_by="lot")
        .groupBy(
            "source_key", "budget", "wanted", shiftright("lot", shift).alias("bucket")
        )
        .agg(
            F.sum("size").alias("words"),
            F.min("lot").alias("lot"),
            F.max("lot").alias("last"),
        )
    )
    window = preceding_frame(
        Window.partitionBy("source_key", "budget").orderBy("bucket")
    )
    preceding_words = coalesce(F.sum("words").over(window), lit(0))
    remaining_df = histogram.withColumn("wanted", col("wanted") - preceding_words)
    return checkpoint_dataframe(remaining_df.filter("wanted >= 0 AND wanted < words"))


def _find_sampling_thresholds(
    sampling_keys: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the key ``threshold`` that samples the remaining word count, per source and budget."""
    boundaries = targets.filter("wanted > 0").selectExpr("*", "0L AS bucket")
    resolved_dfs = []
    for shift in range(SAMPLING_KEY_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        boundaries = boundaries.select("source_key", "bucket", "budget", "wanted")
        refined_df = _refine_boundaries(
            sampling_keys, Lookup(boundaries, ["source_key", "bucket"]), shift
        )
        resolved_dfs.append(refined_df.filter("lot = last"))
        boundaries = refined_df.filter("lot < last")
        if boundaries.isEmpty():
            break
    # Each boundary is now a single key. Include it if the total ends up at least as close to target.
    return reduce(DataFrame.union, resolved_dfs).selectExpr(
        "source_key", "budget", "lot + if(2 * wanted >= words, 1, 0) AS threshold"
    )


class SourceMix:
    """A sampling plan that gives the number of copies of each document for one or more budgets.

    Document size is the number of words delimited by ASCII whitespace, or 0 for null text. Sampling
    is deterministic and selects whole documents, so a source misses its target by at most half a
    document. A null source is treated as a separate source. Rows with the same id and text share a
    sampling key and are selected together; ids may be null. Sources with no weight or no words
    contribute nothing, and an empty input produces an empty mix.

    Args:
        weighting: Assigns each source its relative share of a budget.
        budgets: Target mix sizes, as multiples of the total corpus size.
        max_repeats: Caps each target at this multiple of its source's size. Excess is redistributed
            to the other sources by weight; if all are capped, the mix falls short of the budget.
    """

    def __init__(
        self,
        documents: DataFrame,
        weighting: Weighting,
        budgets: Sequence[float] = (1.0,),
        max_repeats: float = 2.0,
        seed: int = 0,
        id_column: str = "doc_id",
        text_column: str = "text",
        source_column: str = "source",
    ):
        if not budgets or min(budgets) < 0 or max_repeats <= 0:
            raise ValueError(
                "A mix needs budgets of at least 0, and max_repeats above 0"
            )
        self.documents = documents
        self.id_column = id_column
        self.budgets = sorted({float(budget) for budget in budgets})
        source = col(source_column).cast("string")
        self._source_key = coalesce(concat(lit("0"), source), lit("1"))
        document_hash = xxhash64(lit(seed), id_column, text_column)
        self._lot = shiftrightunsigned(document_hash, 64 - SAMPLING_KEY_BITS)
        word_count = regexp_count(col(text_column), lit(_WORD_PATTERN))
        self._lots = stage_as_parquet(
            documents.select(
                col(id_column).alias("id"),
                source.alias("source"),
                self._source_key.alias("source_key"),
                coalesce(word_count, lit(0)).cast("long").alias("size"),
                self._lot.alias("lot"),
            )
        )
        targets = self._targets(weighting, float(max_repeats))
        self.plan = targets.join(
            _find_sampling_thresholds(self._lots, targets),
            ["source_key", "budget"],
            "left",
        )

    def _targets(self, weighting: Weighting, max_repeats: float) -> DataFrame:
        """Compute ``target`` words per source and budget: full ``passes``, remainder ``wanted``."""
        sizes = self._lots.groupBy("source_key", "source").agg(
            F.sum("size").alias("source_size")
        )
        weighted_df = weighting(stage_as_parquet(sizes))
        sources = stage_as_parquet(
            weighted_df.select("source_key", "source_size", "weight")
        )

        def build_target(budget: float) -> Column:
            uncapped_words = col("weight") * _compute_words_per_weight(
                sources, budget, max_repeats
            )
            target_words = least(uncapped_words, col("source_size") * max_repeats)
            return struct(lit(budget).alias("budget"), target_words.alias("target"))

        targets = inline(array(*map(build_target, self.budgets)))
        return sources.select("source_key", "source_size", targets).selectExpr(
            "*",
            "bigint(round(target)) div greatest(source_size, 1) AS passes",
            "bigint(round(target)) % greatest(source_size, 1) AS wanted",
        )

    def _plan_for(self, budget: float | None) -> Lookup:
        budget = self.budgets[-1] if budget is None else budget
        if budget not in self.budgets:
            raise ValueError(
                f"The mix was planned for {self.budgets}, not for {budget}"
            )
        return Lookup(self.plan.filter(col("budget") == budget), ["source_key"])

    @staticmethod
    def _copies() -> Column:
        return expr("passes + if(lot < threshold, 1, 0)")

    def takings(self, budget: float | None = None) -> DataFrame:
        """Return each row's ``size``, source size and target, ``copies`` and words ``taken``.

        ``budget`` must be one of the planned budgets and defaults to the largest.
        """
        return (
            self._plan_for(budget)
            .joined_to(self._lots, spread_by="lot")
            .withColumns(
                {"copies": self._copies(), "taken": self._copies() * col("size")}
            )
            .select("id", "size", "source_size", "target", "taken", "source", "copies")
            .withColumnRenamed("id", self.id_column)
        )

    def mixed(self, budget: float | None = None) -> DataFrame:
        """Return one row per sampled document copy, adding or replacing the 1-based ``copy``."""
        joined_df = pack_and_join_lookup(
            self.documents, self._source_key, self._plan_for(budget), lot=self._lot
        )
        return unpack_rows(
            joined_df, {"copy": explode_range(lit(1), self._copies().cast("int"))}
        )
