"""Tests that validate models against closed-form solutions, held-out outcomes and synthetic scenarios."""

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from blockweir.models.demand import agreement_with_reviews, genuine_demand_score
from blockweir.models.pickup import (
    backtest_pickup_model,
    score_queue,
    train_pickup_model,
)
from blockweir.models.reward_rate import reward_rate_model
from blockweir.models.segments import BEHAVIOUR_FEATURES, curator_segments
from blockweir.plans.queue import port_queue
from blockweir.reports.queue import demand_score_agreement
from blockweir.reports.sql import get_sql
from blockweir.sources.blocks import BlockRange, block_span
from blockweir.sources.dataset import Dataset
from blockweir.sources.inputs import literal_table
from tests.support.chain import UNIT, address, word
from tests.support.compare import collect_sorted_rows, run_duckdb
from tests.support.sessions import sample_folder, session_with
from tests.support.unruly import populate_fuzzed_chain


@pytest.fixture(scope="module")
def sample(spark):
    return Dataset(spark, str(sample_folder("sf0.1")))


def assert_least_squares(dataset):
    ids, *columns = zip(
        *sorted(run_duckdb(dataset.folder, get_sql("reward_samples"))[1])
    )
    log_reward, log_stake, log_seconds = np.log(columns)
    design_matrix = np.column_stack([np.ones(len(ids)), log_stake, log_seconds])
    fitted = design_matrix @ np.linalg.lstsq(design_matrix, log_reward, rcond=1e-10)[0]
    actual_ids, *actual_columns = zip(
        *collect_sorted_rows(reward_rate_model(dataset.allocations, dataset.rewards))
    )
    assert actual_ids == ids
    np.testing.assert_allclose(
        actual_columns, np.exp([log_reward, fitted, log_reward - fitted]), rtol=1e-9
    )


def test_expected_rewards_match_numpy_least_squares(sample):
    assert_least_squares(sample)


@pytest.mark.parametrize(
    "stakes_and_seconds",
    [
        [(7, 5)],
        [(7, 5), (9, 50)],
        [(7, 5), (7, 50), (7, 80), (7, 9)],
        [(2, 4), (3, 9), (5, 25), (7, 49)],
    ],
    ids=["one row", "two rows", "constant stake", "collinear"],
)
def test_reward_model_handles_rank_deficient_features(chain, stakes_and_seconds):
    for allocation_id, (stake, seconds) in enumerate(
        [*stakes_and_seconds, (0, 5), (5, 0), (5, -1)]
    ):
        chain.sealed(
            "AllocationCreated", 10, allocation_id=allocation_id, tokens=stake * UNIT
        )
        reward = 3**allocation_id % 11 * UNIT
        chain.sealed(
            "IndexingRewardsCollected",
            10 + seconds,
            allocation_id=allocation_id,
            tokens_rewards=reward,
        )
    assert_least_squares(chain.dataset())


def test_pickup_model_predicts_held_out_outcomes_without_data_leakage(sample, tmp_path):
    model_path = str(tmp_path / "model")
    backtest_rows = collect_sorted_rows(
        backtest_pickup_model(sample.curation, sample.allocations, model_path)
    )
    _, scores, picked_up = map(np.array, zip(*backtest_rows))
    area_under_curve = (scores[picked_up, None] > scores[~picked_up]).mean()
    assert area_under_curve > 0.75

    block_range = block_span(sample.allocations)
    cutoff_filter = f"block_number <= {block_range.middle}"
    training_dfs = [
        df.filter(cutoff_filter).repartition(3)
        for df in (sample.curation, sample.allocations)
    ]
    cutoff_model = train_pickup_model(
        *training_dfs, BlockRange(block_range.first, block_range.middle)
    )
    assert collect_sorted_rows(
        score_queue(cutoff_model, *training_dfs, block_range.middle)
    ) == [row[:2] for row in backtest_rows]
    assert collect_sorted_rows(port_queue(*training_dfs), "deployment_id") == [
        row[:1] for row in backtest_rows
    ]

    current_scores_df = score_queue(
        LogisticRegressionModel.load(model_path), sample.curation, sample.allocations
    )
    queue_df = port_queue(sample.curation, sample.allocations)
    assert collect_sorted_rows(
        current_scores_df, "deployment_id"
    ) == collect_sorted_rows(queue_df, "deployment_id")
    assert current_scores_df.filter("score NOT BETWEEN 0 AND 1").isEmpty()


def test_pickup_model_predicts_equal_probabilities_without_training_data(
    chain, tmp_path
):
    chain.sealed("AllocationClosed", 0, allocation_id=9)
    for deployment in (1, 2):
        chain.sealed(
            "Signalled", 40, deployment_id=deployment, signal=deployment * UNIT
        )
    chain.sealed("AllocationCreated", 100, deployment_id=1)
    dataset = chain.dataset()
    backtest_df = backtest_pickup_model(
        dataset.curation, dataset.allocations, str(tmp_path / "model")
    )
    assert collect_sorted_rows(backtest_df) == [
        (word(1), 0.5, True),
        (word(2), 0.5, False),
    ]


def test_segments_are_compact_and_independent_of_partitioning(spark, sample):
    segments_df = curator_segments(sample.curation)
    labelled_features = np.array(
        collect_sorted_rows(segments_df, *BEHAVIOUR_FEATURES, "segment")
    )
    points = np.log1p(labelled_features[:, :-1])
    labels = labelled_features[:, -1].astype(int)
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == labels).mean() > 0.97
    assert ((points - centroids[labels]) ** 2).sum() < 0.2 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()

    reconfigured_dataset = Dataset(
        session_with(spark, {"spark.sql.shuffle.partitions": "3"}), sample.folder
    )
    assert collect_sorted_rows(
        curator_segments(reconfigured_dataset.curation.repartition(5))
    ) == collect_sorted_rows(segments_df)


def test_segmentation_handles_fewer_distinct_points_than_clusters(chain):
    for curator, tokens in enumerate([1, 1, 1, 1, 1, 1, 5000]):
        chain.sealed("Signalled", curator=curator, tokens=tokens * UNIT)
    chain.sealed("Burned", curator=6, deployment_id=1)
    chain.sealed("Burned", curator=7)
    assert collect_sorted_rows(curator_segments(chain.dataset().curation)) == [
        *((address(curator), 1, 0, 1, 1.0, 0) for curator in range(6)),
        (address(6), 1, 1, 1, 5000.0, 1),
    ]


def test_demand_score_ranks_synthetic_scenarios(chain):
    independent, indexer_funded, one_owner, scripted, dust = range(1, 6)
    chain.sealed("AllocationClosed", indexer=999)
    for deployment in range(1, 6):
        for curator in range(10 * deployment, 10 * deployment + 3):
            shares = {scripted: 2000 * UNIT, dust: curator}.get(
                deployment, (2000 + curator) * UNIT
            )
            chain.sealed(
                "Signalled", curator=curator, deployment_id=deployment, signal=shares
            )
            funder = {indexer_funded: 999, one_owner: 10 * one_owner}.get(deployment, 0)
            chain.sealed("Transfer", from_address=funder, to_address=curator, tokens=1)
    for deployment in (6, 7):
        chain.sealed(
            "Signalled", curator=1, deployment_id=deployment, signal=2000 * UNIT
        )
        chain.sealed(
            "AllocationCreated",
            indexer=999,
            allocation_id=deployment,
            deployment_id=deployment,
        )
    dataset = chain.dataset()

    ranked_rows = genuine_demand_score(
        dataset.curation, dataset.allocations, dataset.transfers
    ).collect()
    assert [
        (row.deployment_id, row.owners, row.scripted_share, row.indexer_funded_share)
        for row in ranked_rows
    ] == [
        (word(independent), 3, 0, 0),
        (word(indexer_funded), 3, 0, 1),
        (word(one_owner), 1, 0, 0),
        (word(scripted), 3, 1, 0),
        (word(dust), 3, 0, 0),
    ]
    assert (
        ranked_rows[0].score > 0.8
        and ranked_rows[2].score < 0.5
        and ranked_rows[-1].score == 0
    )


def test_every_queue_entry_gets_a_demand_score(chain):
    dataset = populate_fuzzed_chain(chain, seed=3).dataset()
    allocations_df = dataset.allocations.filter("block_number < 30000")
    scores_df = genuine_demand_score(
        dataset.curation, allocations_df, dataset.transfers
    ).filter("score BETWEEN 0 AND 1")
    assert (
        collect_sorted_rows(scores_df, "deployment_id")
        == collect_sorted_rows(
            port_queue(dataset.curation, allocations_df), "deployment_id"
        )
        != []
    )


def test_agreement_uses_latest_verdict_and_gives_ties_half_weight(spark):
    scores_df = literal_table(
        spark,
        zip("abcde", [0.9, 0.4, 0.4, 0.1, 0.7]),
        "deployment_id string, score double",
    )
    verdicts = zip(
        "abbcdd", ["independent", "script", "independent", "script", "script", None]
    )
    reviews_df = literal_table(
        spark,
        [(review_id, *verdict, 0) for review_id, verdict in enumerate(verdicts)],
        "review_id long, deployment_id string, verdict string, reviewed_at long",
    )
    agreement = collect_sorted_rows(agreement_with_reviews(scores_df, reviews_df))
    assert agreement == [("independent", 2, 0.65, 0.5), ("script", 2, 0.25, 0.875)]


def test_demand_score_agrees_with_held_out_reviews(spark):
    separation = dict(
        collect_sorted_rows(
            demand_score_agreement(spark, str(sample_folder("sf0.1"))),
            "verdict",
            "separation",
        )
    )
    assert min(separation["one_owner"], separation["script"]) >= 0.7
