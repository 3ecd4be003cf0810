"""Read-only analyses of prices, trading activity and news impact."""
