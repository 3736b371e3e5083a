"""Modelling jobs on stored page creations: classification, clustering, forecasting and scoring."""
