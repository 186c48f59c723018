SELECT block_number,
       log_index,
       round_even(tokens::DOUBLE / 1e18, 0)::BIGINT AS tokens_whole,
       round_even(signal::DOUBLE / 1e18, 0)::BIGINT AS signal_whole
FROM curation_events
