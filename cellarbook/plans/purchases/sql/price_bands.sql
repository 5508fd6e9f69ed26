SELECT unnest(['Under £10', '£10-20', '£20-50', '£50-100', 'Over £100']) AS price_band
