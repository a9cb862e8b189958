make_timestamp(epoch_us(:value))
