"""Resample a corpus to match target token shares by source, language and topic jointly.

Token counts are aggregated per *cell*, a (source, language, topic) combination. Iterative
proportional fitting, or raking (Deming and Stephan, 1940), then scales the cell weights to each
margin in turn until all targets are met, and each document is sampled at its cell's rate. The
implementation uses DataFrame expressions, and fitting shuffles only the aggregated cells.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat_ws,
    create_map,
    explode,
    expr,
    greatest,
    least,
    lit,
    lower,
    size,
    split,
    try_divide,
    try_element_at,
    when,
    zeroifnull,
)

from dialgraph.llm.rows import (
    pack_row,
    text_or_empty,
    deterministic_uniform,
    unpack_row,
)
from dialgraph.llm.topics import (
    GENERAL_TOPIC,
    ClusteringConfig,
    learn_topics,
    build_topics_literal,
    split_corpus,
    text_digest,
    assign_text_topics,
    with_topic,
)
from dialgraph.operators.keyed import skew_safe_join
from dialgraph.session import configured
from dialgraph.sources.workspace import ScratchSpace, materialize, scratch_space

log = logging.getLogger(__name__)

MARGINS = ("source", "lang", "topic")
CELLS_IN_ONE_TASK = 200_000

_SWEEPS_PER_CHECK = 6
_WEIGHT_RANGE = (1e-12, 1e12)
_TARGET_MISS_THRESHOLD = 0.01
# Whole-stage codegen compiles and caches a class per sweep step, which is wasteful on small inputs.
_FEW_CELLS_SETTINGS = {"spark.sql.codegen.wholeStage": "false"}

Target = Mapping[str | None, float] | float
# Adds a column for each named expression, summed over all cells that share a margin value.
MarginTotalsFn = Callable[..., DataFrame]


class ConvergenceError(RuntimeError):
    """Raised when the sampling rates do not converge within ``max_sweeps``."""


@dataclass(frozen=True)
class MixtureConfig:
    """Target distribution and fitting settings for a corpus mixture.

    Each margin's target is either a mapping of values to weights, where unlisted values get zero
    weight, or an exponent applied to the current shares: 1 preserves them and 0 makes them uniform.
    ``token_share`` is the output size as a fraction of the input tokens.

    ``max_epochs`` caps each cell's sampling rate. When the cap applies, output size takes priority
    over the shares: a value with too few tokens is sampled at the cap, and its shortfall is
    redistributed proportionally across the other values.

    ``topics`` is a column name, a mapping of topics to keywords, or a config for learning topics
    from the texts. Learned topics are language-specific, so their exponent applies per language.

    Raking converges when a sweep reallocates at most a ``tolerance`` fraction of sampled tokens.
    """

    source: Target = 0.3
    lang: Target = 0.7
    topic: Target = 0.9
    token_share: float = 0.5
    max_epochs: float = 1.0
    topics: str | Mapping[str, str] | ClusteringConfig = ClusteringConfig()
    seed: int = 0
    tolerance: float = 1e-4
    max_sweeps: int = 3000


def mix(docs: DataFrame, mixture: MixtureConfig = MixtureConfig()) -> DataFrame:
    """Return the sampled rows, columns unchanged, each repeated according to ``plan_mixture``."""
    plan = _build_sampling_plan(docs, mixture)
    return unpack_row(plan.select("row", explode(array_repeat(lit(0), col("copies")))))


def plan_mixture(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Add each row's ``topic``, ``n_tokens``, sampling ``rate`` and number of sampled ``copies``.

    Tokens are whitespace-delimited words. A rate of 2.3 gives two copies, plus a third with
    probability 0.3. Sampling is deterministic, based on a hash of the seed, id and text.

    A null source or language is treated as a distinct value. Null or blank texts have no tokens and
    are never sampled; long texts are not truncated. Duplicate rows are each counted and are sampled
    together. Input columns are preserved unless an output column has the same name. Empty input
    produces empty output.
    """
    output_cols = {name: col(name) for name in ("topic", "n_tokens", "rate", "copies")}
    return unpack_row(_build_sampling_plan(docs, mixture), **output_cols)


def build_margin_report(
    docs: DataFrame, mixture: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Report ``present``, ``wanted`` and ``expected`` token counts per ``margin`` and ``value``."""
    cells = _rake_cells(
        _cells(_with_cell_columns(docs, mixture)), mixture, CELLS_IN_ONE_TASK
    )
    return _margin_totals(cells)


def fit_rates(
    cells: DataFrame,
    mixture: MixtureConfig = MixtureConfig(),
    cells_in_one_task: int = CELLS_IN_ONE_TASK,
) -> DataFrame:
    """Fit a sampling ``rate`` per cell. Requires the ``MARGINS`` columns and positive ``tokens``.

    If the targets conflict, output size and source targets take priority, and a warning reports the
    deviation for each missed margin. Raises ``ConvergenceError`` if the rates do not converge.
    With more than ``cells_in_one_task`` cells, e.g. when every web host is a source, fitting is
    distributed across the cluster and gives the same result.
    """
    return _rake_cells(cells, mixture, cells_in_one_task).select(
        *MARGINS, "tokens", "rate"
    )


def _build_sampling_plan(docs: DataFrame, mixture: MixtureConfig) -> DataFrame:
    rows = _with_cell_columns(
        docs, mixture, draw=deterministic_uniform(lit(mixture.seed), "doc_id", "text")
    )
    rows_with_rates = skew_safe_join(
        rows, fit_rates(_cells(rows), mixture).drop("tokens"), MARGINS
    )
    rate = when(col("n_tokens") > 0, col("rate")).otherwise(0.0)
    return rows_with_rates.withColumns(
        {"rate": rate, "copies": ceil(rate - col("draw")).cast("int")}
    )


def _with_cell_columns(
    docs: DataFrame, mixture: MixtureConfig, **extra_cols: Column
) -> DataFrame:
    """Pack each row and add its margin columns, ``n_tokens`` and any extra columns."""
    margin_cols = {name: col(name).cast("string") for name in ("source", "lang")}
    if isinstance(mixture.topics, ClusteringConfig):
        rows = pack_row(docs, **margin_cols, **extra_cols, digest=text_digest())
        return _with_learned_topic(rows, docs, mixture.topics)
    words = array_remove(split(lower(text_or_empty()), r"\s"), "")
    rows = pack_row(docs, **margin_cols, **extra_cols, words=words)
    rows = rows.withColumn("n_tokens", size("words").cast("long"))
    if isinstance(mixture.topics, str):
        rows = rows.withColumn("topic", col("row")[mixture.topics].cast("string"))
    else:
        rows = with_topic(
            rows.withColumn("topics", build_topics_literal(mixture.topics))
        )
    return rows.drop("words")


def _with_learned_topic(
    rows: DataFrame, docs: DataFrame, clustering: ClusteringConfig
) -> DataFrame:
    """Add ``topic`` and ``n_tokens``, reusing the tokenization pass needed to learn the topics."""
    with split_corpus(docs) as corpus:
        assignments = materialize(
            assign_text_topics(corpus, learn_topics(corpus, clustering)), "mixture"
        )
    topic = concat_ws(": ", "lang", coalesce("topic", lit(GENERAL_TOPIC)))
    rows = skew_safe_join(rows, assignments, ["lang", "digest"])
    return rows.withColumns({"n_tokens": zeroifnull("n_tokens"), "topic": topic})


def _cells(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*MARGINS)
        .agg(F.sum("n_tokens").alias("tokens"))
        .filter("tokens > 0")
    )


def _rake_cells(
    cells: DataFrame, mixture: MixtureConfig, cells_in_one_task: int
) -> DataFrame:
    """Return materialized cells with their ``rate`` and portion of each margin value's demand."""
    spark = cells.sparkSession
    with scratch_space(spark, "mixture") as scratch:
        cells, cell_count = scratch.save_counted(cells)
        single_task = cell_count <= cells_in_one_task
        with_totals = (
            _totals_by_window if single_task else partial(_totals_by_join, scratch)
        )
        with configured(spark, _FEW_CELLS_SETTINGS if single_task else {}):
            cells = _with_targets(
                scratch.save(_with_demand_and_supply(cells, mixture, with_totals)),
                mixture,
            )
            for margins in (MARGINS[::-1], MARGINS[:1]):
                cells = _fit_until_converged(
                    cells, margins, mixture, with_totals, scratch
                )
            wanted_cols = (f"{margin}_wanted" for margin in MARGINS)
            fitted_cells = cells.select(
                *MARGINS, "tokens", *wanted_cols, _capped_rate(mixture).alias("rate")
            )
            fitted_cells = materialize(fitted_cells, "mixture")
            _warn_on_missed_targets(
                fitted_cells.coalesce(1) if single_task else fitted_cells
            )
    return fitted_cells


def _warn_on_missed_targets(cells: DataFrame) -> None:
    shortfall_expr = expr(
        "try_divide(sum(greatest(wanted - expected, 0)), sum(wanted))"
    )
    for margin, shortfall in (
        _margin_totals(cells).groupBy("margin").agg(shortfall_expr).collect()
    ):
        if (shortfall or 0) > _TARGET_MISS_THRESHOLD:
            log.warning(
                "%.0f%% of the tokens miss the targets by %s", 100 * shortfall, margin
            )


def _margin_totals(cells: DataFrame) -> DataFrame:
    structs = (
        f"struct('{margin}' AS margin, {margin} AS value, {margin}_wanted AS wanted)"
        for margin in MARGINS
    )
    unpivot_expr = f"inline(array({', '.join(structs)}))"
    rows = cells.selectExpr(
        unpivot_expr, "tokens AS present", "tokens * rate AS expected"
    )
    sums = (F.sum(name).alias(name) for name in ("present", "wanted", "expected"))
    return rows.groupBy("margin", "value").agg(*sums)


def _totals_by_window(cells: DataFrame, margin: str, **amounts: Column) -> DataFrame:
    """Add margin totals on one partition, so windows need no shuffle and sweeps can share a job."""
    totals = {
        name: F.sum(amount).over(Window.partitionBy(margin))
        for name, amount in amounts.items()
    }
    return cells.coalesce(1).withColumns(totals)


def _totals_by_join(
    scratch: ScratchSpace, cells: DataFrame, margin: str, **amounts: Column
) -> DataFrame:
    """Add margin totals using map-side aggregation, so no task holds all cells of a language."""
    cells = scratch.save(cells.drop(*amounts))
    totals = cells.groupBy(margin).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    return skew_safe_join(cells, totals, margin)


def _with_demand_and_supply(
    cells: DataFrame, mixture: MixtureConfig, with_totals: MarginTotalsFn
) -> DataFrame:
    """Add demand and supply columns for each margin.

    ``wish`` is the margin value's target weight, ``supply`` is the most tokens it can contribute,
    and ``part`` is the cell's share of that value's input tokens.
    """
    for margin in MARGINS:
        cells = with_totals(cells, margin, total=col("tokens"))
        input_tokens = col("total")
        demand = _wish(getattr(mixture, margin), col(margin), input_tokens)
        cell_share = col("tokens") / input_tokens
        cells = cells.withColumns(
            {f"{margin}_wish": demand, f"{margin}_part": cell_share}
        )
    if isinstance(mixture.topics, ClusteringConfig) and not isinstance(
        mixture.topic, Mapping
    ):
        cells = with_totals(cells, "lang", total=expr("topic_wish * topic_part"))
        demand_in_lang = expr("topic_wish * topic_part * lang_wish / total")
        cells = with_totals(cells, "topic", within=demand_in_lang).withColumn(
            "topic_wish", col("within")
        )
    is_eligible = least(*(f"{margin}_wish" for margin in MARGINS)) > 0
    cells = cells.withColumn("weight", is_eligible.cast("double") * mixture.token_share)
    supply = is_eligible.cast("double") * col("tokens") * mixture.max_epochs
    for margin in MARGINS:
        cells = with_totals(cells, margin, **{f"{margin}_supply": supply})
    return cells


def _with_targets(cells: DataFrame, mixture: MixtureConfig) -> DataFrame:
    """Add the ``target`` token count for each of the cell's margin values.

    Uses water-filling: demand is scaled up to fill the token budget, with each value capped at its
    supply. Iteration stops once no additional value reaches its cap.
    """
    budget = (cells.agg(F.sum("tokens")).first()[0] or 0) * mixture.token_share

    def next_scale(margin: str, scale: float) -> Column:
        demand, supply, cell_share = (
            col(f"{margin}_{name}") for name in ("wish", "supply", "part")
        )
        capped_tokens = zeroifnull(
            F.sum(when(demand * scale >= supply, supply * cell_share))
        )
        uncapped_demand = F.sum(when(demand * scale < supply, demand * cell_share))
        return greatest(try_divide(budget - capped_tokens, uncapped_demand), lit(scale))

    scales = [(0.0,) * len(MARGINS)]
    while len(scales) < 2 or any(
        new > old * (1 + 1e-9) for old, new in zip(*scales[-2:])
    ):
        scales.append(cells.agg(*map(next_scale, MARGINS, scales[-1])).first())
    targets = {}
    for margin, initial_scale, final_scale in zip(MARGINS, scales[1], scales[-1]):
        demand = col(f"{margin}_wish")
        targets[f"{margin}_wanted"] = demand * initial_scale * col(f"{margin}_part")
        targets[f"{margin}_target"] = least(demand * final_scale, f"{margin}_supply")
    return cells.withColumns(targets).select(*MARGINS, "tokens", *targets, "weight")


def _wish(target: Target, value: Column, input_tokens: Column) -> Column:
    if not isinstance(target, Mapping):
        return F.pow(input_tokens, lit(target))
    non_null_weights = {
        name: float(weight) for name, weight in target.items() if name is not None
    }
    entries = (lit(item) for entry in non_null_weights.items() for item in entry)
    weight_map = create_map(*entries).cast("MAP<STRING, DOUBLE>")
    null_weight = when(value.isNull(), float(target.get(None, 0)))
    return coalesce(null_weight, try_element_at(weight_map, value), lit(0.0))


def _fit_until_converged(
    cells: DataFrame,
    margins: Sequence[str],
    mixture: MixtureConfig,
    with_totals: MarginTotalsFn,
    scratch: ScratchSpace,
) -> DataFrame:
    rate = _capped_rate(mixture)
    tokens = col("tokens")
    change_expr = try_divide(
        F.sum(tokens * F.abs(rate - col("before"))), F.sum(tokens * rate)
    )
    for _ in range(0, mixture.max_sweeps, _SWEEPS_PER_CHECK):
        for _ in range(_SWEEPS_PER_CHECK):
            cells = cells.withColumn("before", rate)
            for margin in margins:
                cells = _scale_to_margin(cells, margin, mixture, with_totals)
        cells, relative_change = scratch.save_measured(cells, change_expr)
        if (relative_change or 0.0) <= mixture.tolerance:
            return cells
    raise ConvergenceError(
        f"the rates are still moving after {mixture.max_sweeps} sweeps"
    )


def _scale_to_margin(
    cells: DataFrame, margin: str, mixture: MixtureConfig, with_totals: MarginTotalsFn
) -> DataFrame:
    """Run one raking step. A value's shortfall is covered by its cells still below the rate cap."""
    weight = col("weight")
    target = col(f"{margin}_target")
    total = col("total")
    sampled_tokens = col("tokens") * _capped_rate(mixture)
    cells = with_totals(
        cells,
        margin,
        total=sampled_tokens,
        free=when(weight < mixture.max_epochs, sampled_tokens),
    )
    growth_factor = 1 + zeroifnull(try_divide(target - total, "free"))
    scaled = weight * when(total > target, target / total).otherwise(growth_factor)
    min_weight, max_weight = map(lit, _WEIGHT_RANGE)
    clamped = when(weight > 0, least(greatest(scaled, min_weight), max_weight))
    return cells.withColumn("weight", clamped.otherwise(0.0))


def _capped_rate(mixture: MixtureConfig) -> Column:
    return least("weight", lit(mixture.max_epochs))
