SELECT * FROM own_benchmark_fit
