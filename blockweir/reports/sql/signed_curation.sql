-- Curation events with their amounts as numbers, negative for burns.
SELECT *,
       event_name = 'Signalled' AS is_mint,
       if(is_mint, 1, -1) * signal::HUGEINT AS signal_change,
       if(is_mint, 1, -1) * tokens::HUGEINT AS token_change
FROM curation_events
