SELECT * FROM hybrid_ranking WHERE rank <= 5
