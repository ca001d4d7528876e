SELECT ticker, date,
       row_number() OVER (ORDER BY date, ticker) AS row_no,
       if(5 * row_no <= 4 * count(*) OVER (), 'train', 'validation') AS subset,
       quintile
FROM build_training_set
