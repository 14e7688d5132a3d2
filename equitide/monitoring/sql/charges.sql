-- Each distinct charge or refund.
SELECT DISTINCT * FROM platform_metrics WHERE metric_name = 'cost_usd' AND metric_value IS NOT NULL
