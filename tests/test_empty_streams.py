"""Streams whose input gives no result."""

import pytest

from candlewick.jobs import streams
from candlewick.schemas import CANDLE_COLUMNS, COIN_FIELDS, COIN_TICK, ENVELOPE, FX_TICK, MARKET_CAP_COLUMNS


@pytest.mark.parametrize("job,columns", [
    (streams.stream_candles, CANDLE_COLUMNS), (streams.stream_market_cap, MARKET_CAP_COLUMNS),
    (streams.stream_dedupe, [*streams.POSITION, *COIN_FIELDS]), (streams.stream_decode_validate, [*streams.POSITION, *COIN_FIELDS])])
def test_no_input_gives_no_rows(spark, tmp_path, job, columns):
    for name, schema in {"coin_ticks": COIN_TICK, "fx_ticks": FX_TICK, "coin_messages": ENVELOPE}.items():
        spark.createDataFrame([], schema).write.parquet(f"{tmp_path}/{name}.parquet")
    out = job(spark, str(tmp_path))
    assert out.columns == columns and out.count() == 0
