"""Test that skew-aware operators match plain Spark results and split hot keys across tasks."""

from random import Random

import pytest

from tapemill.functions import derive, to_named_columns
from tapemill.functions.market import HAS_VENUE, VENUE
from tapemill.functions.times import (
    DAY,
    EPOCH,
    MICROSECOND,
    MINUTE,
    SECOND,
    time_bucket_start,
)
from tapemill.operators import eigen
from tapemill.operators.bars import (
    IS_PRICED_TICK,
    compute_bar_returns,
    build_bars,
    tick_ohlc_aggregates,
)
from tapemill.operators.comoments import venue_comoments
from tapemill.operators.components import connected_components
from tapemill.operators.cuts import TASK_ROWS_SETTING
from tapemill.operators.joins import (
    BROADCAST_BYTES_SETTING,
    join_lookup,
    last_tick_at,
    next_tick_after,
)
from tapemill.operators.series import (
    Series,
    add_global_row_number,
    running_last,
    running_max,
    running_sum,
)
from tapemill.operators.trailing import compute_trailing_ranges
from tapemill.schemas import TICK_SCHEMA
from tapemill.session import configured, materialize
from tests.support.compare import assert_rows_equal, assert_dataframes_equal

ROWS, TASK_ROWS = 30_000, 2_000


@pytest.fixture
def skewed(spark):
    """Yield ticks where one symbol has half of all rows and one of its timestamps has a sixth."""
    with configured(
        spark, {TASK_ROWS_SETTING: str(TASK_ROWS), BROADCAST_BYTES_SETTING: "0"}
    ):
        yield spark.range(ROWS).selectExpr(
            "id AS seq",
            "if(id % 2 = 0, 'HOT', string(id % 50)) AS symbol",
            "double(nullif(pmod(hash(id), 7), 0)) AS price",
            "timestamp_millis(if(id % 6 = 0, 5000, pmod(hash(id, 1), 20000))) AS event_time",
        )


def max_slice_size(df):
    return df.groupBy("symbol", "slice").count().selectExpr("max(count)").first()[0]


def test_hot_key_is_split_even_within_one_timestamp(skewed):
    cuts = Series.of(skewed, ["symbol"], ["event_time", "seq"]).cuts
    padded = cuts.assign(skewed, before=3, after=3)
    assert max_slice_size(padded) < TASK_ROWS
    assert_dataframes_equal(padded.where("NOT borrowed").select(skewed.columns), skewed)
    assert padded.count() < 1.2 * ROWS


@pytest.mark.parametrize(
    "copies", ["if(seq % 10 = 0, 3, 1)", f"if(seq = 6, {ROWS}, 1)"]
)
def test_sliced_windows_match_native_windows(skewed, copies):
    duplicated = derive(skewed, copy=f"explode(sequence(1, {copies}))").drop("copy")
    series = Series.of(
        duplicated, ["symbol"], ["event_time", "seq"], "seq % 7 != 0"
    ).distinct()
    sliced = series.rolling(
        before=40,
        after=2,
        behind=f"lag(seq, 40) {series.over()}",
        ahead=f"lead(seq, 2) {series.over()}",
    ).running(
        total=running_sum("price"), top=running_max("seq"), known=running_last("price")
    )
    over = "OVER (PARTITION BY symbol ORDER BY event_time, seq)"
    expected = derive(
        skewed.where("seq % 7 != 0"),
        behind=f"lag(seq, 40) {over}",
        ahead=f"lead(seq, 2) {over}",
        total=f"sum(price) {over}",
        top=f"max(seq) {over}",
        known=f"last(price, true) {over}",
    )
    assert_dataframes_equal(sliced.rows.select(expected.columns), expected)


def test_global_row_number_orders_special_characters_and_nulls(skewed):
    prefix = """elt(int(seq % 3) + 1, 'é', '"', '')"""
    names = skewed.selectExpr(f"nullif({prefix} || seq, '2') AS name")
    expected = derive(names, place="bigint(row_number() OVER (ORDER BY name))")
    assert_dataframes_equal(add_global_row_number(names, ["name"], "place"), expected)


@pytest.mark.parametrize(
    ("find", "pick", "condition"),
    [
        (last_tick_at, "max", "t.event_time <= due"),
        (next_tick_after, "min", "t.event_time > due"),
    ],
)
def test_as_of_joins_match_across_slices_without_ticks(
    spark, skewed, find, pick, condition
):
    ticks = skewed.where("seq % 1001 = 0")
    probes = skewed.selectExpr("symbol", "seq AS probe", "event_time AS due")
    reference_sql = f"""
        SELECT p.symbol, probe, due,
               {pick}(struct(event_time, seq, price)) FILTER (WHERE {condition}) AS tick
        FROM {{probes}} p LEFT JOIN {{ticks}} t ON p.symbol = t.symbol GROUP BY ALL"""
    columns = ["symbol", "probe", "due", "tick.*"]
    expected = spark.sql(reference_sql, probes=probes, ticks=ticks).select(columns)
    assert_dataframes_equal(
        find(probes, ticks, "due", "probe").select(columns), expected
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_lookup_join_above_broadcast_limit_matches_native_join(skewed, how):
    ticks = derive(skewed, symbol="nullif(symbol, '1')")
    lookup = materialize(ticks.where("symbol != '3'").groupBy("symbol").count())
    assert_dataframes_equal(
        join_lookup(ticks, lookup, ["symbol"], how), ticks.join(lookup, ["symbol"], how)
    )


@pytest.mark.parametrize("width", [MINUTE, DAY])
def test_bars_order_trades_with_extreme_seqs_and_microsecond_timestamps(spark, width):
    rng = Random(1)
    seqs = [-(2**63), -1, 0, 1, 2**36 - 1, 2**36, 2**47 - 1, 2**47, 2**63 - 1]
    times = [
        EPOCH + n * MICROSECOND for n in (-1000, -1, 0, 999, 1000, 1001, 59_999_000)
    ]
    rows = [
        (seq, str(symbol), rng.random(), rng.choice(times), 1.0)
        for symbol in range(300)
        for seq in rng.sample(seqs, 4)
    ]
    ticks = spark.createDataFrame(rows, TICK_SCHEMA)
    expected = ticks.groupBy(
        *to_named_columns(timestamp=time_bucket_start("event_time", width)), "symbol"
    ).agg(*to_named_columns(**tick_ohlc_aggregates("struct(event_time, seq)")))
    assert_dataframes_equal(build_bars(ticks, width).select(expected.columns), expected)


def test_trailing_ranges_match_when_aggregated_by_timestamp(spark, awkward):
    ticks = awkward.read("tick_data").where(IS_PRICED_TICK)
    with configured(spark, {TASK_ROWS_SETTING: "1"}):
        by_timestamp = compute_trailing_ranges(ticks, 7 * SECOND)
    assert_dataframes_equal(compute_trailing_ranges(ticks, 7 * SECOND), by_timestamp)


def test_connected_components_of_chain_and_star_graphs(spark):
    edge_rows = [(f"c{n}", f"c{n + 1}") for n in range(60)] + [
        ("s", f"s{n}") for n in range(40)
    ]
    edges = spark.createDataFrame(edge_rows, ["node", "neighbor"]).repartition(3)
    labels = connected_components(edges, edges_at_once=20).collect()
    assert len(labels) == 61 + 41
    assert all(node[0] == component[0] for node, component in labels)
    assert len({component for _, component in labels}) == 2


def test_comoments_do_not_depend_on_tile_size(awkward):
    returns = derive(
        compute_bar_returns(awkward.read("ohlcv_data")).where(HAS_VENUE), venue=VENUE
    )
    assert_dataframes_equal(
        venue_comoments(returns, tile_symbols=2, tile_minutes=50),
        venue_comoments(returns),
    )


def test_large_venues_get_same_factor_without_pairwise_comoments(spark, monkeypatch):
    input_row_counts = []

    def comoments_spy(returns):
        input_row_counts.append(returns.count())
        return venue_comoments(returns)

    monkeypatch.setattr(eigen, "venue_comoments", comoments_spy)
    # One common and one idiosyncratic return per symbol give cosine similarities of 0.9 or -0.9.
    signs = {"a": 1, "b": 1, "c": -1, "d": 1}
    rows = [("V", symbol, 0, 3.0 * sign) for symbol, sign in signs.items()]
    rows += [("V", symbol, minute, 1.0) for minute, symbol in enumerate(signs, 1)]
    returns = spark.createDataFrame(
        rows, ["venue", "symbol", "minute", "bar_return"]
    ).selectExpr(
        "venue", "symbol", "timestamp_seconds(60 * minute) AS timestamp", "bar_return"
    )
    expected = [("V", symbol, sign / 2, 3.7, 4) for symbol, sign in signs.items()]
    for dense_symbols in (3, 4):
        factors = eigen.compute_leading_factors(
            materialize(returns), dense_symbols=dense_symbols
        )
        assert_rows_equal(factors, expected, rtol=1e-5)
    assert input_row_counts == [0, len(rows)]
