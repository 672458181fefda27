SELECT * FROM reader_ranking WHERE rank <= 10
