SELECT model_id FROM saved_models ORDER BY saved_at DESC, model_id DESC LIMIT 1
