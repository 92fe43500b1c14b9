"""Check the physical plans of the core queries for scalability regressions."""

import pytest
from tapemill.plans import bars, indicators, quality, trades


@pytest.fixture
def plan_of(stored, capsys):
    def explain(query) -> str:
        stored.run(query).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("query", [bars.ohlcv_1m])
def test_first_and_last_aggregates_use_one_shuffle_and_no_sort(plan_of, query):
    plan = plan_of(query)
    assert plan.count(") Exchange") == 1
    assert "partial_max_by" in plan and "Sort" not in plan


@pytest.mark.parametrize("query", [trades.running_vwap, indicators.bollinger_bands])
def test_windows_share_one_shuffle_and_avoid_python_udfs(plan_of, query):
    plan = plan_of(query)
    assert plan.count(") Exchange") == plan.count(") Sort") == 1
    assert "Python" not in plan and "Arrow" not in plan


def test_offset_gaps_query_prunes_payload_column(plan_of):
    assert "payload" not in plan_of(quality.topic_offset_gaps)


def test_payloads_are_decoded_once(plan_of):
    assert plan_of(trades.approx_heavy_symbols).count(") ArrowEvalPython") == 1
