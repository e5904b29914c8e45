SELECT own.symbol, own.trade_date, own.record_no, own.day_return, own.mean_return AS avg_return_7,
       earliest.trade_date AS window_start, own.record_no >= 8 AS is_base
FROM {daily_records} AS own
LEFT JOIN {daily_records} AS earliest
    ON earliest.symbol = own.symbol AND earliest.record_no = own.record_no - 7
