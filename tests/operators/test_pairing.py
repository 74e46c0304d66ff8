"""Pairing produces a maximal matching: no ticket is reused and no compatible pair remains."""

from random import Random

from pyspark.sql import functions as F

from sparkroster.operators import skew
from sparkroster.operators.pairing import blocking_keys, match_requests_to_offers
from sparkroster.sources.storage import create_small_df
from tests.support.compare import assert_rows_equal, collect_rows

SCHEMA = "ticket int, is_offer boolean, precedence int, team string, topics array<int>"


def test_matching_is_maximal_and_unaffected_by_splitting_large_blocks(
    spark, monkeypatch
):
    rng = Random(0)
    teams = ["hot"] * 6 + ["a", None]
    topics = [1, 1, 1, 2, 3, None]
    rows = [
        (ticket, rng.random() < 0.3, 0, rng.choice(teams), rng.choices(topics, k=2))
        for ticket in range(200)
    ]
    tiers = [[blocking_keys(F.col("team"), any_of=F.col("topics"))]]

    def is_compatible(request, offer):
        same_team = request[3] is not None and request[3] == offer[3]
        shared_topics = set(request[4]) & set(offer[4]) - {None}
        return not request[1] and offer[1] and same_team and shared_topics

    pairs = collect_rows(
        match_requests_to_offers(create_small_df(spark, rows, SCHEMA), tiers)
    )
    matched_tickets = {ticket for pair in pairs for ticket in pair}
    unmatched_rows = [row for row in rows if row[0] not in matched_tickets]
    assert len(matched_tickets) == 2 * len(pairs)
    assert all(is_compatible(rows[request], rows[offer]) for request, offer in pairs)
    assert not any(
        is_compatible(request, offer)
        for request in unmatched_rows
        for offer in unmatched_rows
    )

    monkeypatch.setattr(skew, "HARMLESS_ROWS", 0)
    assert_rows_equal(
        match_requests_to_offers(create_small_df(spark, rows, SCHEMA), tiers), pairs
    )


def test_tier_order_overrides_precedence(spark):
    requests = [
        (1, False, 1, "a", None),
        (2, False, 2, "a", [7]),
        (3, False, 3, "a", [9]),
    ]
    offers = [(4, True, 1, "a", [9]), (5, True, 2, "a", [8])]
    tiers = [[blocking_keys(any_of=F.col("topics"))], [blocking_keys(F.col("team"))]]
    assert_rows_equal(
        match_requests_to_offers(
            create_small_df(spark, requests + offers, SCHEMA), tiers
        ),
        [(3, 4), (1, 5)],
    )
