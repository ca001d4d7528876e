SELECT * EXCLUDE (purpose) FROM model_outputs WHERE purpose = 'past'
