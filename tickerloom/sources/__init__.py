"""Input sources: tables with explicit schemas, wide-format price downloads and quote pages."""
