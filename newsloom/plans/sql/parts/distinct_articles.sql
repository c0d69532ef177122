SELECT DISTINCT * FROM articles
