-- The streamed RV table equals the batch daily RV.
{rv_daily}
