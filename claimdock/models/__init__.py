"""Models that predict expected amounts, saved as MLlib pipelines that score table rows directly."""
