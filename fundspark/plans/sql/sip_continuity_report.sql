SELECT investor_id,
       round_even((last_sip - first_sip) * 100 / (sip_count - 1), 0) / 100 AS avg_gap_days, status
FROM sip_investors WHERE status <> 'NEW'
