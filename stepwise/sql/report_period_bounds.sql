SELECT period, n_days, lo, hi FROM periods
