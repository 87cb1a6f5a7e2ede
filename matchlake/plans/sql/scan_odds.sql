SELECT *, make_timestamp(odd_epoch * 1000000) AS ts FROM odds
