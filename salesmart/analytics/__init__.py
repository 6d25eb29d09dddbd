"""Analyses beyond the standard reports: customers, products, baskets, prices and drill-downs."""
