"""Tests that approximate aggregates stay within their stated error bounds."""

from math import ceil, floor

from tapemill.plans import trades


def test_approx_trade_size_quantiles_within_error_bounds(data):
    volumes_by_symbol = data.series("""
        SELECT symbol, volume FROM tick_data
        WHERE symbol IS NOT NULL AND isfinite(volume) AND volume > 0 ORDER BY volume""")
    rows = data.run(trades.approx_trade_size_quantiles).collect()
    assert sorted(row.symbol for row in rows) == sorted(volumes_by_symbol)
    for row in rows:
        [sorted_volumes] = volumes_by_symbol[row.symbol]
        count = len(sorted_volumes)
        assert row.tick_count == count
        assert row.p50 <= row.p90 <= row.p99
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = max(floor((quantile - 0.005) * count), 1)
            max_rank = min(ceil((quantile + 0.005) * count) + 1, count)
            assert (
                sorted_volumes[min_rank - 1] <= estimate <= sorted_volumes[max_rank - 1]
            )


def test_approx_price_levels_within_error_bounds(data):
    exact_rows = data.rows("""
        SELECT symbol, event_time::DATE AS trade_date, count(*), count(DISTINCT price)
        FROM tick_data WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
        GROUP BY GROUPING SETS ((symbol, trade_date), (symbol))""")
    exact_counts = {(symbol, date): counts for symbol, date, *counts in exact_rows}
    for row in data.run(trades.approx_price_levels).collect():
        tick_count, level_count = exact_counts.pop((row.symbol, row.trade_date))
        assert row.tick_count == tick_count
        assert abs(row.price_levels - level_count) <= max(2, 0.05 * level_count)
    assert not exact_counts
