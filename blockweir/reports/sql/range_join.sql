SELECT block_number, log_index, epoch, event_name, start_block, end_block
FROM escrow_events
JOIN {{epoch_boundaries}} ON block_number BETWEEN start_block AND end_block
