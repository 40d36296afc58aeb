SELECT CAST(date_trunc('week', make_timestamp(epoch_us(issued_at))) AS DATE) AS week_start, dataset, country_un_code,
       count(*) AS revisions,
       count(*) FILTER (change_kind = 'withdraw') AS withdrawals,
       count(*) FILTER (received_at > issued_at + INTERVAL 24 HOURS) AS late_revisions,
       max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM trade_revisions)
GROUP BY ALL
