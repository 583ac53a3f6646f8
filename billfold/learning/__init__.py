"""Models trained on invoice history: confidence, risk, forecasts, segments and categories."""
