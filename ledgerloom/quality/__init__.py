"""Data quality: profile the raw sheets and measure the effect of each cleaning rule."""
