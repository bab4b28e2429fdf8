SELECT * FROM saved_models ORDER BY saved_at DESC, model_path DESC LIMIT 1
