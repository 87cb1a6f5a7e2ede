SELECT *, make_timestamp(epoch * 1000000) AS ts FROM fixtures
