-- Aggregate: three percentiles of `measured`, with enough decimals to interpolate exactly.
quantile_cont(measured::DECIMAL(18, 6), [0.5, 0.75, 0.95])::DOUBLE[]
