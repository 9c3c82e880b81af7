"""The forecasting models: logistic baseline, boosted trees, isotonic calibration and goal model."""
