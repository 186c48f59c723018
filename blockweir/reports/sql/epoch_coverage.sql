WITH epochs AS {{epoch_boundaries}}
SELECT epoch,
       if(end_block < start_block, 0, end_block - start_block + 1) AS blocks,
       if(end_block < last_seen, 0, end_block - last_seen) AS uncertain_blocks,
       coalesce((SELECT min(epoch) FROM epochs WHERE epoch > this.epoch) - epoch - 1, 0) AS absorbed_epochs,
       end_block < last_seen AS is_out_of_order
FROM epochs AS this
