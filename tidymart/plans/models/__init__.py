"""Models trained on the joined tables: low reviews, delivery times, freight, weights, buyers and sellers."""
