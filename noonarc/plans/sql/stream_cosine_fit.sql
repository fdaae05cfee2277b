SELECT * FROM daily_cosine_fit
