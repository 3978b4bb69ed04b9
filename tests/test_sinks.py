import glob
import os
import uuid

import pytest
from tickframe.sources.sinks import write_candle_lines


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_candle_files_per_symbol_in_time_order(spark, sf001, scratch):
    from tickframe.operators.candles import format_candles
    from tickframe.plans.trade_queries import trade_candles

    out = _fresh(scratch, "candles")
    lines = format_candles(trade_candles(spark, sf001))
    write_candle_lines(lines.select("symbol", "bar_start", "line"), out)
    folders = glob.glob(os.path.join(out, "symbol=*"))
    assert len(folders) == lines.select("symbol").distinct().count()
    for folder in folders[:10]:
        files = sorted(glob.glob(os.path.join(folder, "part-*")))
        assert len(files) == 1
        text = open(files[0]).read().splitlines()
        moments = [t.split(",")[1] for t in text]
        assert moments == sorted(moments)
    with pytest.raises(Exception):
        write_candle_lines(lines.select("symbol", "bar_start", "line"), out)
