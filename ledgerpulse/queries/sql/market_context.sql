WITH accepted AS (
    SELECT seq, record_ts, metric_name,
           [coalesce(value, 0)::DOUBLE, coalesce(previous_value, 0)::DOUBLE] AS reading,
           coalesce(floor(epoch_us(recorded_at) / 1000), 0)::BIGINT AS updated_ms
    FROM market_ticks
    WHERE metric_name IS NOT NULL
    QUALIFY updated_ms > greatest(0, max(updated_ms) OVER (
        ORDER BY record_ts, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
), readings AS (
    SELECT seq, updated_ms,
           arg_max(reading, updated_ms) FILTER (metric_name = 'ecb_rate') OVER so_far AS ecb,
           arg_max(reading, updated_ms) FILTER (metric_name = 'btp_bund_spread') OVER so_far AS spread,
           arg_max(reading, updated_ms) FILTER (metric_name = 'irs_10y') OVER so_far AS swap,
           arg_max(reading, updated_ms) FILTER (metric_name = 'inflation_rate') OVER so_far AS inflation
    FROM accepted
    WINDOW so_far AS (ORDER BY updated_ms)
)
SELECT seq, updated_ms, coalesce(ecb[1], 0) AS ecb_rate, coalesce(ecb[2], 0) AS ecb_rate_previous,
       ecb_rate - ecb_rate_previous AS ecb_delta,
       ['falling', 'stable', 'rising'][sign(ecb[1] - ecb[2]) + 2] AS ecb_direction,
       coalesce(spread[1], 0) AS btp_bund_spread, coalesce(spread[2], 0) AS btp_bund_spread_previous,
       btp_bund_spread - btp_bund_spread_previous AS spread_delta,
       coalesce(swap[1], 0) AS irs_10y, coalesce(swap[2], 0) AS irs_10y_previous,
       coalesce(inflation[1], 0) AS inflation_rate, coalesce(inflation[2], 0) AS inflation_rate_previous
FROM readings
