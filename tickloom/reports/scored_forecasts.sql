SELECT * FROM {validated_forecast}
WHERE validation_status = 'validated_with_realtime' AND error_pct IS NOT NULL
