-- uses: market_report
SELECT section, item, place, value::BIGINT AS total FROM market_report WHERE metric = 'count'
