SELECT * FROM cold_start_ranking WHERE rank <= 5
