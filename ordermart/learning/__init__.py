"""Spark ML models trained on earlier orders and evaluated on later ones."""
