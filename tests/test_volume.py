"""Volume-weighted candles and volume profiles with hand-worked results."""

from builders import at, trades_frame

from tickframe.plans.volume_queries import volume_profile, vwap_bars


def _trades(spark):
    recv = at("20260310", 12, 0)
    row = lambda moment, deal, price, volume: ("A", "F", moment, deal, price, volume, 0, "B", recv)
    return trades_frame(
        spark,
        [
            row("20260310100000000", 1, 10.0, 1),
            row("20260310100000000", 1, 10.0, 1),
            row("20260310100100000", 2, 20.0, 3),
            row("20260310100200000", 3, 40.0, None),
            row("20260310100700000", 4, 5.0, -2),
            row("20260311100030000", 5, 7.0, 4),
            row("20260311093000000", 6, 7.0, 9),
            row("2026031110003000", 7, 7.0, 100),
        ],
    )


def test_vwap_beside_candles(spark):
    rows = sorted(tuple(r) for r in vwap_bars(_trades(spark)).collect())
    assert rows == [
        ("A", at("20260310", 10, 0), 10.0, 40.0, 10.0, 40.0, 17.5),
        ("A", at("20260310", 10, 5), 5.0, 5.0, 5.0, 5.0, None),
        ("A", at("20260311", 10, 0), 7.0, 7.0, 7.0, 7.0, 7.0),
    ]


def test_profile_pools_days(spark):
    rows = {r.bar_offset_ms: r.volume for r in volume_profile(_trades(spark)).collect()}
    assert rows == {36_000_000: 8, 36_300_000: 0, 34_200_000: 9}
