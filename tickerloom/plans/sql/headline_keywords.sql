SELECT DISTINCT headline_id, ticker, published_at, received_at,
       lower(coalesce(headline, '')) AS text,
       list_sum(list_transform(
         ['above', 'beat', 'bullish', 'buy', 'growth',
          'outperform', 'positive', 'raised', 'strong', 'upgrade'],
         lambda word: len(string_split(text, word)) - 1)) AS good,
       list_sum(list_transform(
         ['bearish', 'below', 'cut', 'decline', 'downgrade',
          'miss', 'negative', 'sell', 'underperform', 'weak'],
         lambda word: len(string_split(text, word)) - 1)) AS bad
FROM headlines
WHERE ticker IS NOT NULL
