"""Seller, product and customer scoring for an online marketplace, on Spark."""
