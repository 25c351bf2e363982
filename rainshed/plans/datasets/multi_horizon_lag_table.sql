-- uses: complete_rows
SELECT network_id, ts, rainfall,
    list(rainfall) OVER (
        PARTITION BY network_id ORDER BY ts DESC ROWS BETWEEN 1 FOLLOWING AND 24 FOLLOWING
    ) AS rainfall_lags,
    epoch(ts - lag(ts, 24) OVER series) / 3600 AS lookback_hours,
    epoch(lead(ts) OVER series - ts) / 3600 AS hours_ahead,
    lead(rainfall, 1) OVER series AS target_1, lead(rainfall, 3) OVER series AS target_3,
    lead(rainfall, 6) OVER series AS target_6, lead(rainfall, 24) OVER series AS target_24
FROM complete_rows
WINDOW series AS (PARTITION BY network_id ORDER BY ts)
QUALIFY lookback_hours IS NOT NULL AND hours_ahead IS NOT NULL
