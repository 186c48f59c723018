"""Event audits that detect values that overflow the views' numeric type, and missing or duplicate events."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from blockweir.functions import uint256
from blockweir.functions.amounts import to_amount
from blockweir.functions.events import POSITION
from blockweir.ingest.decoding import get_accepted_logs, explode_decoded_parameters
from blockweir.operators.combine import union_all
from blockweir.operators.joins import anti_join
from blockweir.operators.running import (
    previous_value,
    running_total,
    with_running_measures,
)
from blockweir.plans.allocations import is_close, is_creation, is_resize
from blockweir.plans.curation import is_mint, signal_change
from blockweir.sources.feed import Feed
from blockweir.sources.schemas import ALLOCATIONS, CURATION, FEES, REWARDS, HistoryTable


def overflow_audit(history: Mapping[HistoryTable, DataFrame]) -> DataFrame:
    """Return the value count, overflow count (>= 10^38) and maximum of every uint256 column, even if empty."""

    def profile_column(table: HistoryTable, name: str) -> Column:
        labels = lit(table.name).alias("history_table"), lit(name).alias("column_name")
        return struct(
            *labels,
            *_value_counts(col(name)),
            uint256.numeric_max(col(name)).alias("max_value"),
        )

    return union_all(
        df.select(
            inline(
                array(*(profile_column(table, name) for name in table.uint256_columns))
            )
        )
        for table, df in history.items()
    )


def exact_uint256_totals(feed: Feed) -> DataFrame:
    """Compute the counts, minimum, maximum and exact sum of every uint256 parameter in the accepted logs."""
    values = explode_decoded_parameters(
        get_accepted_logs(feed),
        feed.catalog,
        lambda parameter: parameter.abi_type == "uint256",
    )
    param_value = col("param_value")
    return values.groupBy("table_name", "param_name").agg(
        *_value_counts(param_value),
        uint256.numeric_min(param_value).alias("min_value"),
        uint256.numeric_max(param_value).alias("max_value"),
        uint256.exact_sum(param_value).alias("total"),
    )


def event_invariant_audit(
    allocations: DataFrame, rewards: DataFrame, fees: DataFrame, curation: DataFrame
) -> DataFrame:
    """Return one row per event and violated ``rule``, with the allocation or deployment ID as ``subject``.

    - ``no_creation``: a resize, close, reward or fee references an allocation that was never created.
    - ``repeated_creation``, ``repeated_close``: the allocation already had an event of that type.
    - ``resize_break``: a resize's old size does not match the allocation's previous size.
    - ``reward_split``: a reward is not the sum of the indexer's and the delegators' shares.
    - ``overdrawn_burn``: a burn leaves the curator with a negative share balance in the deployment.
    """
    dependent_events = union_all(
        _with_table_name(df, table).select("history_table", *POSITION, "allocation_id")
        for table, df in {
            ALLOCATIONS: allocations.filter(~is_creation()),
            REWARDS: rewards,
            FEES: fees,
        }.items()
    )
    orphaned_events = anti_join(
        dependent_events, allocations.filter(is_creation()), "allocation_id"
    )

    lifecycles = with_running_measures(
        _with_table_name(allocations, ALLOCATIONS),
        ["allocation_id"],
        POSITION,
        creations=running_total(is_creation().cast("int")),
        closes=running_total(is_close().cast("int")),
        size_before=previous_value(when(~is_close(), col("tokens"))),
    )
    holdings = with_running_measures(
        _with_table_name(curation, CURATION),
        ["curator", "deployment_id"],
        POSITION,
        holding=running_total(signal_change()),
    )
    expected_rewards = to_amount("tokens_indexer_rewards") + to_amount(
        "tokens_delegation_rewards"
    )
    return union_all(
        [
            _find_violations(orphaned_events, "allocation_id", no_creation=lit(True)),
            _find_violations(
                lifecycles,
                "allocation_id",
                repeated_creation=is_creation() & (col("creations") > 1),
                repeated_close=is_close() & (col("closes") > 1),
                resize_break=is_resize() & (col("old_tokens") != col("size_before")),
            ),
            _find_violations(
                _with_table_name(rewards, REWARDS),
                "allocation_id",
                reward_split=to_amount("tokens_rewards") != expected_rewards,
            ),
            _find_violations(
                holdings,
                "deployment_id",
                overdrawn_burn=~is_mint() & (col("holding") < 0),
            ),
        ]
    )


def _with_table_name(df: DataFrame, table: HistoryTable) -> DataFrame:
    return df.withColumn("history_table", lit(table.name))


def _value_counts(column: Column) -> list[Column]:
    return [
        count(column).alias("n_values"),
        count_if(uint256.overflows_amount(column)).alias("n_overflow"),
    ]


def _find_violations(
    events: DataFrame, subject_column: str, **rules: Column
) -> DataFrame:
    """Return the events that violate one of ``rules``. The conditions must be mutually exclusive."""
    violated_rule = coalesce(
        *(when(is_violated, name) for name, is_violated in rules.items())
    )
    return events.select(
        violated_rule.alias("rule"),
        "history_table",
        *POSITION,
        col(subject_column).alias("subject"),
    ).dropna(subset=["rule"])
