"""Model training and inference. Training data stays distributed; only fitted parameters are collected."""
