"""Statistical models of deliveries, reviews and sellers. Rows stay on executors; only coefficients are collected."""
