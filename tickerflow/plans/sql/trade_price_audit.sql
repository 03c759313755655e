-- uses: dated_trades, latest_bars
SELECT t.stock_name, event_type, transaction_timestamp, price, bar_date,
    CASE WHEN starts_with(event_type, 'buy_') THEN open_price ELSE close_price END AS reference_price,
    CASE WHEN reference_price IS NULL OR reference_price <= 0 OR NOT isfinite(reference_price) THEN 'no_reference'
        WHEN price IS NULL OR isnan(price) OR price < reference_price / 2 OR price > reference_price * 2
            THEN 'off_market' END AS finding
FROM dated_trades t ASOF LEFT JOIN latest_bars bars ON bars.stock_name = t.stock_name AND bar_date <= trade_day
WHERE finding IS NOT NULL
