"""Read-only reports on downloads, stored prices, fund performance and peer rankings."""
