SELECT * FROM aligned_indices
