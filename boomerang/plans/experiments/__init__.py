"""Jobs for model comparison, backtesting, ablation and feature importance."""
