SELECT parcel.* EXCLUDE (id), sale.logerror, sale.day AS transactiondate
FROM {{parcels_without_nan}} AS parcel
JOIN {{dated_sales}} AS sale USING (parcelid)
WHERE propertylandusetypeid = 261 AND year(sale.day) <= 2017
